"""Column expressions behind the business rules.

Every function returns a :class:`pyspark.sql.Column` built from Spark built-ins,
so the rules stay inside whole-stage code generation and contract values are
folded into the plan as literals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: ColumnOrName, marker: str = "_dbt_utils_surrogate_key_null_") -> Column:
    """Deterministic lower-case hex MD5 of the key parts.

    Parts are cast to text (dates as YYYY-MM-DD), a NULL part is replaced by
    ``marker`` and the parts are joined by ``-``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(marker)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


# Sex codes and their labels; anything else becomes "Non spécifié".
SEX_LABELS = {"H": "Homme", "F": "Femme", "X": "Non binaire"}
SEX_UNKNOWN = "Non spécifié"


def recode(c: ColumnOrName, mapping: Mapping[str, str] = SEX_LABELS, default: str = SEX_UNKNOWN) -> Column:
    """Exact-match recoding with a default for every other value, NULL included."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(_col(c) == F.lit(code), F.lit(label)) if expr is None else expr.when(_col(c) == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def age_in_years(birth: ColumnOrName, at: ColumnOrName | dt.date) -> Column:
    """Completed years from ``birth`` to ``at``, truncated toward zero (negative for future births)."""
    at_col = F.lit(at) if isinstance(at, dt.date) else _col(at)
    return F.timestamp_diff("YEAR", _col(birth), at_col).cast("int")


def dates_coherent(birth: ColumnOrName, death: ColumnOrName, floor: dt.date, as_of: dt.date) -> Column:
    """False if death precedes birth, birth is after ``as_of`` or before ``floor``; true otherwise (NULL birth too)."""
    b, d = _col(birth), _col(death)
    bad = F.coalesce(d < b, F.lit(False)) | F.coalesce(b > F.lit(as_of), F.lit(False)) | F.coalesce(b < F.lit(floor), F.lit(False))
    return ~bad


def matches_pattern(c: ColumnOrName, regex: str) -> Column:
    """Whole-value regular expression match; NULL gives false."""
    return F.coalesce(_col(c).rlike(regex), F.lit(False))


def masked(c: ColumnOrName, value: str) -> Column:
    """The constant ``value`` in place of the column, NULLs included."""
    return F.lit(value).cast("string")


def close_open_period(end: ColumnOrName, sentinel: dt.date) -> Column:
    """A NULL (open) period end replaced by ``sentinel``."""
    return F.coalesce(_col(end), F.lit(sentinel))


def is_active(end: ColumnOrName, as_of: dt.date) -> Column:
    """The period has no end or ends on or after ``as_of``; the start is ignored."""
    e = _col(end)
    return e.isNull() | (e >= F.lit(as_of))


def in_domain(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; NULL gives NULL."""
    return _col(c).isin(list(values))


def exceeds_cap(kind: ColumnOrName, amount: ColumnOrName, caps: Mapping[str, int]) -> Column:
    """Amount strictly above the cap of its exact type; false without a cap or with NULLs."""
    k, a = _col(kind), _col(amount)
    expr = None
    for type_name, cap in caps.items():
        cond = k == F.lit(type_name)
        val = a > F.lit(cap)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def daily_rate(amount: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Amount per covered day, at least one day; NULL dates divide by one.

    Rounded half away from zero to two places, as DECIMAL(12,2).
    """
    days = F.greatest(F.datediff(_col(end), _col(start)) + F.lit(1), F.lit(1)).cast("long")
    cents = unscaled(amount)
    # Whole cents, rounded by adding half a day's share before the integer division.
    rounded = F.call_function("div", F.abs(cents) * 2 + days, days * 2)
    return rescaled(F.when(cents < 0, -rounded).otherwise(rounded), precision=12)


def unscaled(c: ColumnOrName, scale: int = 2) -> Column:
    """A DECIMAL(p, ``scale``) column as whole units of its last place (cents for scale 2)."""
    return (_col(c) * F.lit(10**scale)).cast("long")


def rescaled(units: Column, scale: int = 2, precision: int = 22) -> Column:
    """The DECIMAL(``precision``, ``scale``) of a number of units of the last place; a product, as decimal divisions are slow."""
    return (units.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")


def exact_sum(c: ColumnOrName, scale: int = 2, precision: int = 22) -> Column:
    """Exact sum of a DECIMAL(p, ``scale``) column as DECIMAL(``precision``, ``scale``).

    Sums the unscaled values as 64-bit integers (cents for scale 2), which
    stays in the fast fixed-width aggregation buffer, then rescales; NULLs
    are ignored and an all-NULL group gives NULL.  An overflow of the 64-bit
    sum raises under ANSI mode instead of wrapping.
    """
    return rescaled(F.sum(unscaled(c, scale)), scale, precision)


def first_of_month(d: ColumnOrName) -> Column:
    return F.trunc(_col(d), "month")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP literal for an instant given in UTC, whatever the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_midnight(d: ColumnOrName) -> Column:
    """Midnight UTC at the start of date ``d`` as a TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86_400))

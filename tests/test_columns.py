"""Column rules on small rows built here, including boundary cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT as C
from audra.functions import columns as X


def one(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_daily_rate_rounds_half_away_from_zero(spark):
    rows = [
        (Decimal("0.25"), dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
        (Decimal("-0.25"), dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
        (Decimal("100.00"), dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
        (Decimal("60.00"), dt.date(2024, 1, 5), dt.date(2024, 1, 1)),
        (Decimal("60.00"), None, dt.date(2024, 1, 1)),
        (Decimal("1500.00"), dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    ]
    got = one(spark, "a decimal(12,2), s date, e date", rows, X.daily_rate("a", "s", "e"))
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("100.00"), Decimal("60.00"), Decimal("60.00"), Decimal("48.39")]


def test_age_truncates_and_handles_leap_day(spark):
    rows = [(dt.date(2004, 2, 29), dt.date(2022, 2, 28)), (dt.date(2004, 2, 29), dt.date(2022, 3, 1)), (dt.date(2030, 1, 1), dt.date(2026, 7, 1)), (None, dt.date(2026, 7, 1))]
    got = one(spark, "b date, a date", rows, X.age_in_years("b", F.col("a")))
    assert got == [17, 18, -3, None]


def test_navs_pattern_is_whole_value(spark):
    rows = [("756.1234.5678.90",), ("756.1234.5678.90\n",), ("756.1234.5678.90 ",), ("7561234567890",), (None,)]
    assert one(spark, "n string", rows, X.matches_pattern("n", C.navs_pattern)) == [True, False, False, False, False]


def test_cap_is_strict_and_exact_case(spark):
    rows = [("LOYER", Decimal("2500.00")), ("LOYER", Decimal("2500.01")), ("loyer", Decimal("9999")), ("PRIME_LAMAL", Decimal("9999")), (None, Decimal("1")), ("LOYER", None)]
    assert one(spark, "k string, a decimal(12,2)", rows, X.exceeds_cap("k", "a", C.caps)) == [False, True, False, False, False, False]


def test_sex_recoding(spark):
    rows = [("H",), ("F",), ("X",), ("h",), (" F",), ("",), (None,), ("M",)]
    got = one(spark, "s string", rows, X.recode("s"))
    assert got == ["Homme", "Femme", "Non binaire"] + ["Non spécifié"] * 5


def test_surrogate_key_null_marker(spark):
    got = one(spark, "a string, b date", [("x", None), ("x", dt.date(2024, 1, 2))], X.surrogate_key("a", "b"))
    import hashlib

    assert got == [
        hashlib.md5(b"x-_dbt_utils_surrogate_key_null_").hexdigest(),
        hashlib.md5(b"x-2024-01-02").hexdigest(),
    ]


def test_domain_is_three_valued(spark):
    assert one(spark, "p string", [("B",), ("b",), (" C",), (None,)], X.in_domain("p", C.permit_types)) == [True, False, False, None]


def test_exact_sum_matches_decimal_sum(spark):
    rows = [("a", Decimal("0.01")), ("a", Decimal("-0.02")), ("a", None), ("b", None), ("c", Decimal("9999999999.99")), ("c", Decimal("9999999999.99"))]
    df = spark.createDataFrame(rows, "k string, a decimal(12,2)")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(X.exact_sum("a").alias("s")).collect()}
    assert got == {"a": Decimal("-0.01"), "b": None, "c": Decimal("19999999999.98")}
    assert df.groupBy("k").agg(X.exact_sum("a").alias("s")).schema["s"].dataType.simpleString() == "decimal(22,2)"


def test_age_band_birthdays(spark):
    rows = [(dt.date(2000, 5, 10), dt.date(2018, 5, 9)), (dt.date(2000, 5, 10), dt.date(2018, 5, 10)), (dt.date(2000, 5, 10), dt.date(2026, 5, 9)),
            (dt.date(2000, 5, 10), dt.date(2026, 5, 10)), (dt.date(1960, 5, 10), dt.date(2025, 5, 9)), (dt.date(1960, 5, 10), dt.date(2025, 5, 10))]
    assert one(spark, "b date, a date", rows, X.age_in_years("b", F.col("a"))) == [17, 18, 25, 26, 64, 65]


def test_amounts_are_rescaled_without_decimal_division(spark):
    df = spark.createDataFrame([("a", Decimal("-9999999999.99")), ("a", Decimal("0.01")), ("b", None)], "k string, a decimal(12,2)")
    sums = df.groupBy("k").agg(X.exact_sum("a").alias("s"))
    assert {r["k"]: r["s"] for r in sums.collect()} == {"a": Decimal("-9999999999.98"), "b": None}
    assert " / " not in sums._jdf.queryExecution().optimizedPlan().toString()

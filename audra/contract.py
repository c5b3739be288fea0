"""The data contract: domains, caps and thresholds shared by every operator.

Operators receive the contract (or single values from it) as arguments, so the
values end up as literals in the Catalyst plan and are constant-folded there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Contract:
    # Build date that replaces every "today" of the rules.
    as_of: dt.date = dt.date(2026, 7, 1)
    # Blocking rules fail the run only in strict mode; otherwise they warn.
    strict: bool = False

    # Roles; only the allowed ones see personal data unmasked.
    default_role: str = "analyste_bi"
    pii_roles: tuple[str, ...] = ("gestionnaire_dossier", "dpo", "auditeur")
    mask_value: str = "MASQUÉ"
    masked_columns: tuple[str, ...] = ("nom", "prenom", "email", "navs")

    # Calendar start and the end date given to open periods.
    calendar_start: dt.date = dt.date(2020, 1, 1)
    open_end: dt.date = dt.date(9999, 12, 31)

    # Residence permit domain.
    permit_types: tuple[str, ...] = ("B", "C", "F", "N", "S", "L")
    # Payment types, in the column order of the monthly pivot.
    payment_types: tuple[str, ...] = (
        "FORFAIT_ENTRETIEN",
        "FORFAIT_INTEGRATION",
        "LOYER",
        "PRIME_LAMAL",
        "AIDE_URGENCE",
        "AVANCE_RENTE",
        "AIDE_EXCEPTIONNELLE",
        "AIDE_MATERIELLE",
        "FORFAIT_ETSP",
    )
    # Cap per single payment, by payment type.
    payment_caps: tuple[tuple[str, int], ...] = (
        ("LOYER", 2500),
        ("FORFAIT_ENTRETIEN", 1800),
        ("AVANCE_RENTE", 3500),
        ("AIDE_URGENCE", 100),
    )
    monthly_cap: int = 5000

    # Health-premium age band (inclusive) and senior age for the allowance.
    lamal_type: str = "PRIME_LAMAL"
    lamal_min_age: int = 18
    lamal_max_age: int = 25
    allowance_type: str = "FORFAIT_ENTRETIEN"
    senior_age: int = 65
    rent_type: str = "LOYER"
    advance_type: str = "AVANCE_RENTE"
    follow_up_months: int = 6
    # Payment types that require a valid residence permit on the payment day.
    permit_required_types: tuple[str, ...] = ("FORFAIT_INTEGRATION", "AIDE_URGENCE", "FORFAIT_ETSP")
    earliest_birth: dt.date = dt.date(1900, 1, 1)

    # Swiss social-insurance number: 756.dddd.dddd.dd (format only).
    navs_pattern: str = r"^756\.\d{4}\.\d{4}\.\d{2}\z"

    # Minimum row counts per bronze table.
    min_rows: tuple[tuple[str, int], ...] = (
        ("bronze_person", 5),
        ("bronze_membership", 5),
        ("bronze_permit", 3),
        ("bronze_payment", 10),
    )
    # Column names never allowed in the gold layer (compared ignoring case).
    forbidden_gold_columns: tuple[str, ...] = ("nom", "prenom", "email", "navs")
    # Source freshness limits in hours.
    freshness_warn_hours: float = 24.0
    freshness_error_hours: float = 72.0
    # Largest tolerated share of bronze payment rows missing from gold.
    reconciliation_tolerance: float = 0.10
    # Volume anomaly test: days of history and z-score threshold.
    volume_history_days: int = 14
    volume_z: float = 3.0
    retention_years: int = 10

    # Surrogate-key marker written for NULL key parts.
    null_key_marker: str = "_dbt_utils_surrogate_key_null_"

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def caps(self) -> dict[str, int]:
        return dict(self.payment_caps)

    @property
    def minimums(self) -> dict[str, int]:
        return dict(self.min_rows)

    @property
    def as_of_ts(self) -> dt.datetime:
        """Midnight UTC at the start of ``as_of``."""
        return dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day, tzinfo=UTC)

    def with_(self, **changes) -> "Contract":
        return replace(self, **changes)


DEFAULT_CONTRACT = Contract()

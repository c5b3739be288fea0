"""Results that involve instants and UTC dates do not depend on the session time zone."""

import datetime as dt

import pytest

from audra.plans import history, quality

UTC = dt.timezone.utc


def _instants(df):
    # Collected timestamps are naive local times of the Python process, so
    # compare them as epoch values; everything else compares as is.
    out = []
    for r in df.collect():
        out.append(tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize(
    "query",
    [quality.source_freshness, quality.ingestion_volume_anomalies, quality.payment_type_volume_anomalies, history.permit_history_replay, history.permit_at_payment_time],
    ids=lambda f: f.__name__,
)
def test_same_result_in_another_session_zone(spark, sf001, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = _instants(query(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        elsewhere = _instants(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere

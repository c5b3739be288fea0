"""Operators on small rows built here: deduplication, overlaps, volume anomalies, reconciliation."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from audra.operators import checks as K
from audra.operators.dedup import dedup_latest
from audra.operators.temporal import count_overlapping, latest_before, overlapping_periods


def test_dedup_total_order_nulls_lowest(spark):
    ts = dt.datetime(2025, 1, 1, 12)
    rows = [
        ("k1", ts, "b1", "old"),
        ("k1", ts, "b2", "tie-later-batch"),
        ("k1", None, "b9", "null-stamp"),
        ("k2", None, "b1", "a"),
        ("k2", None, "b1", "z"),
        (None, ts, "b1", "null-key"),
    ]
    df = spark.createDataFrame(rows, "k string, _ingested_at timestamp, _batch_id string, v string")
    got = {r["k"]: r["v"] for r in dedup_latest(df, ["k"]).collect()}
    assert got == {"k1": "tie-later-batch", "k2": "z", None: "null-key"}
    again = {r["k"]: r["v"] for r in dedup_latest(df.repartition(3), ["k"]).collect()}
    assert again == got


def test_overlaps_boundaries(spark):
    d = dt.date
    rows = [
        ("p1", d(2020, 1, 1), d(2020, 6, 30)),
        ("p1", d(2020, 6, 30), d(2020, 12, 31)),  # shares one day with the first
        ("p2", d(2020, 1, 1), d(2020, 12, 31)),
        ("p2", d(2020, 1, 1), d(2020, 3, 31)),  # equal start: never paired
        ("p3", d(2020, 1, 1), d(2020, 12, 31)),
        ("p3", d(2020, 3, 1), d(2020, 4, 1)),  # nested
        ("p3", d(2020, 3, 15), d(2020, 5, 1)),  # three-way
        ("p4", d(2020, 1, 1), d(2020, 1, 31)),
        ("p4", d(2020, 2, 1), d(2020, 2, 28)),  # adjacent, no overlap
        ("p5", None, d(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "numero_individu string, s date, e date")
    got = sorted((r[0], r[1], r[3]) for r in overlapping_periods(df, "numero_individu", "s", "e").collect())
    assert got == [
        ("p1", d(2020, 1, 1), d(2020, 6, 30)),
        ("p3", d(2020, 1, 1), d(2020, 3, 1)),
        ("p3", d(2020, 1, 1), d(2020, 3, 15)),
        ("p3", d(2020, 3, 1), d(2020, 3, 15)),
    ]


def test_volume_anomalies_spike_gap_and_flat_history(spark):
    base = dt.datetime(2025, 1, 1, 10)
    rows = []
    for day in range(20):
        n = 10 + (day % 2)
        if day == 16:
            n = 0  # a gap
        if day == 18:
            n = 60  # a spike
        rows += [(base + dt.timedelta(days=day),)] * n
    df = spark.createDataFrame(rows, "ts timestamp")
    got = {r["day"]: r["row_count"] for r in K.volume_anomalies(df, "ts").collect()}
    assert got == {dt.date(2025, 1, 17): 0, dt.date(2025, 1, 19): 60}
    flat = spark.createDataFrame([(base + dt.timedelta(days=d),) for d in range(15)] + [(base + dt.timedelta(days=15),)] * 2, "ts timestamp")
    flat_got = [(r["day"], r["z"]) for r in K.volume_anomalies(flat, "ts").collect()]
    assert flat_got == [(dt.date(2025, 1, 16), None)]


def test_reconciliation_exactly_ten_percent_passes(spark):
    src = spark.range(100)
    assert K.reconcile_counts(src, spark.range(90), 0.10).first()["is_failing"] is False
    assert K.reconcile_counts(src, spark.range(89), 0.10).first()["is_failing"] is True
    assert K.reconcile_counts(src, spark.range(120), 0.10).first()["is_failing"] is False


def test_freshness_boundaries(spark):
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    t = lambda h: spark.createDataFrame([(as_of - dt.timedelta(hours=h),)], "_ingested_at timestamp")
    empty = spark.createDataFrame([], "_ingested_at timestamp")
    out = K.freshness({"a": t(24), "b": t(24.01), "c": t(72), "d": t(72.01), "e": empty}, "_ingested_at", as_of, 24, 72)
    assert {r["table_name"]: r["status"] for r in out.collect()} == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "e": "error"}


def test_versioned_table_switches_whole_versions_and_keeps_descriptions(spark, tmp_path):
    from audra.sources.storage import VersionedTable, with_comments

    t = VersionedTable(spark, str(tmp_path / "t"))
    assert t.read() is None
    t.replace(with_comments(spark.range(3), {"id": "row number"}))
    staged = t.stage(spark.range(10))
    assert t.read().count() == 3  # staged, not yet published
    t.publish(staged)
    assert t.read().count() == 10
    t.replace(with_comments(spark.range(2), {"id": "row number"}))
    assert t.read().schema["id"].metadata.get("comment") == "row number"
    t.describe("numbers")
    assert t.description() == "numbers"


def test_interrupted_publication_leaves_the_old_version(spark, tmp_path, monkeypatch):
    from audra.sources.storage import VersionedTable

    t = VersionedTable(spark, str(tmp_path / "t"))
    t.replace(spark.range(4))
    staged = t.stage(spark.range(9))
    with monkeypatch.context() as broken:
        broken.setattr("audra.sources.storage.time.time_ns", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            t.publish(staged)
    assert VersionedTable(spark, t.path).read().count() == 4
    t.discard(staged)
    assert not (tmp_path / "t" / "versions" / staged).exists()
    t.discard(t.current_version())  # published versions stay
    assert t.read().count() == 4


def test_strict_mode_turns_switchable_failures_into_errors(spark):
    from audra.plans.quality import Check, QualityGateError, run_checks

    failing = spark.range(2)
    passing = spark.range(0)
    checks = [Check("switchable", "switch", failing), Check("warning", "warn", failing), Check("ok", "error", passing)]
    relaxed = {r["check_name"]: r["status"] for r in run_checks(spark, checks, strict=False, run_id="r1").collect()}
    assert relaxed == {"switchable": "warn", "warning": "warn", "ok": "pass"}
    import pytest

    with pytest.raises(QualityGateError, match="switchable"):
        run_checks(spark, checks, strict=True, run_id="r2")
    checks.append(Check("blocking", "error", failing))
    with pytest.raises(QualityGateError, match="blocking"):
        run_checks(spark, checks, strict=False, run_id="r3")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_overlapping_pairs_equal_a_plain_loop(spark):
    import random

    rnd = random.Random(5)
    d0 = dt.date(2015, 1, 1)
    rows = []
    for _ in range(400):
        person = "HOT" if rnd.random() < 0.6 else f"P{rnd.randint(1, 20)}"
        s = d0 + dt.timedelta(days=rnd.randint(0, 3000))
        e = rnd.choice([None, s + dt.timedelta(days=rnd.randint(-30, 900)), s])
        rows.append((person, s if rnd.random() > 0.02 else None, e))
    df = spark.createDataFrame(rows, "numero_individu string, s date, e date").withColumn(
        "e", F.coalesce(F.col("e"), F.lit(dt.date(9999, 12, 31)))
    )
    listed = [tuple(r) for r in df.collect() if r["s"] is not None]
    expected = [(k, s, e, s2, e2) for k, s, e in listed for k2, s2, e2 in listed if k == k2 and s < s2 <= e]
    assert expected and sorted(map(tuple, overlapping_periods(df, "numero_individu", "s", "e").collect())) == sorted(expected)


def test_day_profile_equals_a_plain_loop(spark):
    import random

    from audra.operators.temporal import day_profile

    rnd = random.Random(9)
    d0 = dt.date(2015, 1, 1)
    periods = []
    for i in range(300):
        person = "HOT" if rnd.random() < 0.7 else f"P{rnd.randint(1, 10)}"
        s = d0 + dt.timedelta(days=rnd.randint(0, 3000))
        e = rnd.choice([dt.date(9999, 12, 31), s + dt.timedelta(days=rnd.randint(-5, 600))])
        periods.append((person, f"R{i}", s, e))
    points = [(p, d0 + dt.timedelta(days=rnd.randint(-100, 3200))) for p in ["HOT"] * 80 + [f"P{k}" for k in range(1, 12)] * 5 + [None]]
    points += [("HOT", None)]
    pts = spark.createDataFrame(points, "numero_individu string, d date").distinct()
    per = spark.createDataFrame(periods, "numero_individu string, ref string, s date, e date")
    aggs = [F.count("p_ref").alias("n"), F.max(F.struct("p_s", "p_ref"))["p_ref"].alias("latest")]
    got = {(r[0], r[1]): (r["n"], r["latest"]) for r in day_profile(pts, per, "numero_individu", "d", "s", "e", aggs).collect()}
    expected = {}
    for key, day in {tuple(r) for r in points}:
        inside = [(s, ref) for k, ref, s, e in periods if k == key and day is not None and s <= day <= e]
        expected[(key, day)] = (len(inside), max(inside)[1] if inside else None)
    assert got == expected


def test_attribute_period_and_flag_covered(spark):
    from audra.operators.temporal import attribute_period, flag_covered

    d = dt.date
    facts = spark.createDataFrame(
        [("f1", "A", d(2024, 1, 5)), ("f2", "A", d(2024, 1, 5)), ("f3", "A", d(2023, 1, 1)), ("f4", None, d(2024, 1, 5)), ("f5", "B", None)],
        "fid string, k string, at date",
    )
    periods = spark.createDataFrame(
        [("A", d(2020, 1, 1), d(9999, 12, 31), "H1"), ("A", d(2024, 1, 1), d(2024, 1, 31), "H2"), ("A", d(2024, 1, 1), d(2024, 1, 31), "H0")],
        "k string, s date, e date, h string",
    )
    got = {r["fid"]: r["h"] for r in attribute_period(facts, periods, "k", "at", "s", "e", "h", "h").collect()}
    assert got == {"f1": "H2", "f2": "H2", "f3": "H1", "f4": None, "f5": None}
    cov = {r["fid"]: r["covered"] for r in flag_covered(facts, periods, "k", "at", "s", "e", "covered").collect()}
    assert cov == {"f1": True, "f2": True, "f3": True, "f4": False, "f5": False}


def test_latest_before(spark):
    points = spark.sql("SELECT * FROM VALUES ('a', DATE'2024-01-01'), ('a', DATE'2024-02-01'), ('a', DATE'2024-03-05'), ('a', DATE'2024-05-01'), ('b', DATE'2024-01-01'), (NULL, DATE'2024-04-01') AS t(who, day)")
    starts = spark.sql(
        "SELECT * FROM VALUES ('a', DATE'2024-02-01', 'H1'), ('a', DATE'2024-02-01', 'H2'), ('a', DATE'2024-03-01', 'H0'), ('a', DATE'2024-04-01', NULL), (NULL, DATE'2024-01-01', 'H9'), ('b', NULL, 'H9') AS t(who, since, home)"
    )
    got = {(r.who, str(r.day)): r.home for r in latest_before(points, starts, "who", "day", "since", "home").collect()}
    assert got == {("a", "2024-01-01"): None, ("a", "2024-02-01"): "H2", ("a", "2024-03-05"): "H0", ("a", "2024-05-01"): None, ("b", "2024-01-01"): None, (None, "2024-04-01"): None}


def test_overlaps_are_counted_as_their_pairs(spark):
    rng = random.Random(3)
    day = lambda: rng.choice([None, *(dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(12))])
    rows = [(rng.choice(["a", "b", "c", None]), day(), day()) for _ in range(200)]  # reversed and open periods included
    periods = spark.createDataFrame(rows, "who string, since date, until date")
    pairs = overlapping_periods(periods, "who", "since", "until").count()
    assert pairs > 1000
    assert count_overlapping(periods, "who", "since", "until", "n").first().n == pairs
    assert count_overlapping(periods.limit(0), "who", "since", "until", "n").first().n == 0

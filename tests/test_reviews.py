"""Case reviews against plain-Python versions that look at every pair, day or closing time."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from audra.contract import DEFAULT_CONTRACT
from audra.operators.temporal import overlap_counts
from audra.plans import reviews
from audra.plans.silver import COVERAGE_PERIODS_SQL, SILVER_MEMBERSHIPS_SQL, SILVER_PAYMENTS_SQL, SILVER_PERMITS_SQL
from audra.sources.tables import read_bronze
from audra.streaming import changes
from tests.test_brute_force import field, parse, rank, utc

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bronze_payment", "bronze_membership", "bronze_permit", "cdc_messages", "erasure_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    found = con.execute(sql)
    names = [d[0] for d in found.description]
    return [dict(zip(names, r, strict=True)) for r in found.fetchall()]


def test_double_payments(spark, folder):
    groups = defaultdict(list)
    for p in rows(folder, SILVER_PAYMENTS_SQL):
        start, end = p["date_debut_prestation"], p["date_fin_prestation"]
        if None not in (p["numero_individu"], p["type_prestation"], start, end) and start <= end:
            groups[p["numero_individu"], p["type_prestation"]].append((start, end, p["id"]))
    expected = {}
    for own in groups.values():
        reached, chain = None, None
        for start, end, name in sorted(own):
            if reached is None or start > reached:
                chain = start
            reached = max(end, reached or end)
            times = sum(a <= end and b >= start for a, b, _ in own) - 1
            if times:
                expected[name] = (times, chain)
    got = {r.id: (r.nb_chevauchements, r.groupe_debut) for r in reviews.payment_overlap_in_period(spark, folder).collect()}
    assert got == expected and expected


def test_many_overlaps_make_no_pairs(spark):
    rng = random.Random(1)
    periods = [(k, "a", rng.randrange(300), rng.randrange(1, 40)) for k in range(2000)]
    table = spark.createDataFrame(periods, "id int, who string, first int, days int").selectExpr("id", "who", "date_add(date '2020-01-01', first) s", "date_add(date '2020-01-01', first + days - 1) e")
    found = overlap_counts(table, ["who"], "s", "e")
    got = {r.id: r.overlaps for r in found.collect()}
    assert got == {k: sum(a < first + days and a + n > first for _, _, a, n in periods) - 1 for k, _, first, days in periods}


def test_coverage_gaps(spark, folder):
    sql = f"WITH sd AS ({SILVER_MEMBERSHIPS_SQL}), sv AS ({SILVER_PERMITS_SQL}) SELECT * FROM ({COVERAGE_PERIODS_SQL})"
    covered = defaultdict(set)
    last = dt.date(2035, 1, 1)
    for p in rows(folder, sql):
        start, end = p["date_debut"], min(p["date_fin_normalisee"], last)
        if p["numero_individu"] is not None and start is not None:
            covered[p["numero_individu"]] |= {start + DAY * k for k in range((end - start).days + 1)}
    paid = defaultdict(list)
    for p in rows(folder, SILVER_PAYMENTS_SQL):
        paid[p["numero_individu"]].append((p["date_prestation"], p["montant_prestation"] or 0))
    expected = set()
    for person, days in covered.items():
        days = sorted(days)
        for a, b in zip(days, days[1:]):
            if b - a > DAY:
                inside = [x for day, x in paid[person] if day and a < day < b]
                expected.add((person, a + DAY, b - DAY, (b - a).days - 1, len(inside), Decimal(sum(inside))))
    assert set(map(tuple, reviews.coverage_gaps(spark, folder).collect())) == expected and expected


def test_monthly_restatement(spark, folder):
    versions = defaultdict(list)
    for r in rows(folder, "SELECT id, _ingested_at, _batch_id, * EXCLUDE (id, _ingested_at, _batch_id) FROM bronze_payment"):
        if r["id"] is not None:
            r["_ingested_at"] = utc(r["_ingested_at"])
            versions[r["id"]].append((rank(list(r.values())[1:]), r))
    got = {r.mois: tuple(r)[1:] for r in reviews.monthly_restatement(spark, folder).collect()}
    months = [dt.date(2025 + k // 12, k % 12 + 1, 1) for k in range(19)]
    assert sorted(got) == months[:-1]
    for month, after in zip(months, months[1:]):
        closing = dt.datetime.combine(after, dt.time(), dt.timezone.utc)

        def state(seen):
            best = {i: max((v for v in own if seen(v[1])), key=lambda v: v[0], default=None) for i, own in versions.items()}
            return {i: v[1]["montant_prestation"] for i, v in best.items() if v and v[1]["date_prestation"] and month <= v[1]["date_prestation"] < after}

        closed, now = state(lambda r: r["_ingested_at"] is not None and r["_ingested_at"] < closing), state(lambda r: True)
        totals = [sum(x or Decimal(0) for x in s.values()) for s in (closed, now)]
        changed = sum(closed[i] != now[i] for i in closed.keys() & now.keys())
        assert got[month] == (*totals, totals[1] - totals[0], len(closed), len(now), len(now.keys() - closed), len(closed.keys() - now), changed)


def test_contract_changes_equal_two_whole_builds(spark, folder):
    bronze = read_bronze(spark, folder).by_name()
    present = DEFAULT_CONTRACT
    proposed = present.with_(payment_caps=(("LOYER", 900),), payment_types=present.payment_types[1:])
    quick = sorted(map(tuple, reviews.contract_impact(bronze, present, proposed).collect()))
    assert quick and not reviews.contract_impact(bronze, present, present).count()
    # A changed age limit needs whole builds; the other differences stay the same.
    whole = reviews.contract_impact(bronze, present, proposed.with_(senior_age=40)).collect()
    assert sorted(tuple(r) for r in whole if r.colonne != "is_alerte_senior") == quick
    assert {r.valeur_apres for r in whole if r.colonne == "is_alerte_senior"} == {"true"}


def test_erased_subjects_are_filtered_from_the_stream(spark, folder):
    subjects = {r["numero_individu"].strip(" ").upper() for r in rows(folder, "SELECT * FROM erasure_requests")}

    def person(value):
        image = field(parse(value) or {}, "after")
        return str(image.get("numero_individu")).strip(" ").upper() if isinstance(image, dict) else None

    expected = [(m["topic"], m["partition"], m["offset"]) for m in rows(folder, "SELECT * FROM cdc_messages") if person(m["value"]) not in subjects]
    got = [(r.topic, r.partition, r.offset) for r in changes.erased_subject_stream_filter(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_stream_lag(spark, folder):
    expected = defaultdict(list)
    for m in rows(folder, "SELECT * FROM cdc_messages"):
        message = parse(m["value"]) or {}
        committed = (field(message, "source") or {}).get("ts_ms")
        if isinstance(field(message, "after"), dict) and committed is not None:
            at = utc(m["timestamp"])
            expected[m["topic"], at.replace(minute=0, second=0, microsecond=0)].append(at.timestamp() - committed / 1000)
    got = {(r.topic, utc(r.heure)): r for r in changes.stream_current_state_lag(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, delays in expected.items():
        r, most = got[key], max(delays)
        assert r.nb_messages == len(delays) and abs(r.delai_max_s - most) < 1e-3 and abs(r.delai_moyen_s - sum(delays) / len(delays)) < 1e-3
        assert r.statut == ("pass" if most <= 86400 else "warn" if most <= 3 * 86400 else "error")

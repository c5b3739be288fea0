"""Queries without reference SQL, checked against plain-Python versions on the small tables."""

import base64
import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from audra.contract import DEFAULT_CONTRACT
from audra.plans import history as H
from audra.plans import ingest as I
from audra.plans import privacy as P
from audra.plans import reports as R
from audra.plans.silver import SILVER_PAYMENTS_SQL

UTC = dt.timezone.utc
EPOCH = dt.date(1970, 1, 1)


def table(folder, name, sql=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql or f"SELECT * FROM {name}")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def utc(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def parse(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def field(obj, name):
    v = obj.get(name)
    if v is None and isinstance(obj.get("payload"), dict):
        v = obj["payload"].get(name)
    return v


def amount(b64):
    if b64 is None:
        return None
    raw = base64.b64decode(b64)
    return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-2) if raw else None


def day(n):
    return None if n is None else EPOCH + dt.timedelta(days=n)


def decode(after):
    return (
        None if after.get("id") is None else str(after.get("id")),
        after.get("numero_individu"),
        after.get("type_prestation"),
        amount(after.get("montant_prestation")),
        day(after.get("date_debut_prestation")),
        day(after.get("date_fin_prestation")),
        day(after.get("date_prestation")),
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_change_message_decode(spark, folder):
    expected = []
    for m in table(folder, "cdc_messages"):
        if m["topic"] != "cdc.src.prestation":
            continue
        obj = parse(m["value"])
        if obj is None or field(obj, "op") is None:
            continue
        after = field(obj, "after")
        before = field(obj, "before") or {}
        src = field(obj, "source") or {}
        ts = src.get("ts_ms")
        row = decode(after) if after is not None else (None,) * 7
        ident = row[0] if after is not None else (None if before.get("id") is None else str(before.get("id")))
        expected.append((m["partition"], m["offset"], field(obj, "op"), None if ts is None else dt.datetime.fromtimestamp(ts / 1000, UTC), ident, *row[1:]))
    got = [(r[0], r[1], r[2], utc(r[3]), *r[4:]) for r in I.change_message_decode(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_unparsable_messages(spark, folder):
    expected = sorted((m["topic"], m["partition"], m["offset"]) for m in table(folder, "cdc_messages") if m["value"] is not None and parse(m["value"]) is None)
    got = sorted((r["topic"], r["partition"], r["offset"]) for r in I.unparsable_change_messages(spark, folder).collect())
    assert got == expected


def rank(values):
    return tuple((v is not None, v) for v in values)


def test_current_state_merge(spark, folder):
    best = {}
    for r in table(folder, "bronze_payment"):
        if r["id"] is None:
            continue
        cols = [r[c] for c in ("numero_individu", "type_prestation", "montant_prestation", "date_debut_prestation", "date_fin_prestation", "date_prestation")]
        key = (0, rank([utc(r["_ingested_at"]), r["_batch_id"], *cols, r["_source_system"]]))
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, tuple(cols))
    for m in table(folder, "cdc_messages"):
        if m["topic"] != "cdc.src.prestation":
            continue
        obj = parse(m["value"])
        after = None if obj is None else field(obj, "after")
        if not isinstance(after, dict):
            continue
        row = decode(after)
        if row[0] is None:
            continue
        key = (1, rank([utc(m["timestamp"]), m["partition"], m["offset"]]))
        if row[0] not in best or key > best[row[0]][0]:
            best[row[0]] = (key, row[1:])
    expected = sorted(((k, *v[1]) for k, v in best.items()), key=repr)
    got = sorted((tuple(r) for r in I.current_state_merge(spark, folder).collect()), key=repr)
    assert got == expected


def replay(rows, first, last, step=dt.timedelta(hours=4)):
    """Snapshot runs applied one after another, the state updated as rows become visible."""
    rows = sorted((r for r in rows if r["_ingested_at"] is not None), key=lambda r: utc(r["_ingested_at"]))
    order = lambda r: rank([utc(r["_ingested_at"]), r["_batch_id"], r["numero_individu"], r["permis"], r["date_debut"], r["date_fin"], r["_source_system"]])
    state, versions, i, t = {}, defaultdict(list), 0, first
    while t <= last:
        while i < len(rows) and utc(rows[i]["_ingested_at"]) < t:
            r = rows[i]
            if r["id"] not in state or order(r) > order(state[r["id"]]):
                state[r["id"]] = r
            i += 1
        for pid, r in state.items():
            tracked = (r["permis"], r["date_debut"], r["date_fin"])
            v = versions[pid]
            if not v or v[-1][1] != tracked:
                if v:
                    v[-1][3] = t
                v.append([r["numero_individu"], tracked, t, None])
        t += step
    return versions


@pytest.fixture(scope="module")
def replayed(folder):
    return replay(table(folder, "bronze_permit"), H.FIRST_RUN, DEFAULT_CONTRACT.as_of_ts)


def test_permit_history_replay(spark, folder, replayed):
    expected = sorted(((pid, p, *tr, a, b) for pid, vs in replayed.items() for p, tr, a, b in vs), key=repr)
    got = sorted(((r[0], r[1], r[2], r[3], r[4], utc(r[5]), utc(r[6])) for r in H.permit_history_replay(spark, folder).collect()), key=repr)
    assert got == expected


def test_permit_status_transitions(spark, folder, replayed):
    expected = []
    for pid, vs in replayed.items():
        for prev, cur in zip(vs, vs[1:]):
            if prev[1][0] != cur[1][0]:
                expected.append((pid, cur[0], prev[1][0], cur[1][0], cur[2]))
    got = [(r[0], r[1], r[2], r[3], utc(r[4])) for r in H.permit_status_transitions(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_permit_at_payment_time(spark, folder, replayed):
    by_person = defaultdict(list)
    for pid, vs in replayed.items():
        for person, tracked, a, b in vs:
            by_person[person].append((pid, tracked, a, b))
    expected = []
    for p in table(folder, "bronze_payment", f"WITH x AS ({SILVER_PAYMENTS_SQL}) SELECT * FROM x"):
        best = None
        if p["numero_individu"] is not None and p["date_prestation"] is not None:
            moment = dt.datetime.combine(p["date_prestation"], dt.time(), UTC)
            for pid, tracked, a, b in by_person.get(p["numero_individu"], []):
                if a <= moment and (b is None or moment < b):
                    k = (rank([tracked[1]]), pid)
                    if best is None or k > best[0]:
                        best = (k, pid, tracked[0], a)
        expected.append((p["id"], p["numero_individu"], p["date_prestation"]) + ((best[1], best[2], best[3]) if best else (None, None, None)))
    got = [(r[0], r[1], r[2], r[3], r[4], utc(r[5])) for r in H.permit_at_payment_time(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_erased_subject_replays(spark, folder):
    subjects = {}
    for r in table(folder, "erasure_requests"):
        k = r["numero_individu"].strip(" ").upper()
        t = utc(r["requested_at"])
        subjects[k] = min(subjects.get(k, t), t)
    expected = []
    for m in table(folder, "cdc_messages"):
        obj = parse(m["value"])
        after = None if obj is None else field(obj, "after")
        if not isinstance(after, dict) or after.get("numero_individu") is None:
            continue
        k = after["numero_individu"].strip(" ").upper()
        if k in subjects and utc(m["timestamp"]) > subjects[k]:
            expected.append((m["topic"], m["partition"], m["offset"], k))
    got = [tuple(r) for r in P.erased_subject_replays(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_approx_beneficiaries_within_five_percent(spark, folder):
    exact = {
        r["mois"]: (r["n"], r["d"])
        for r in table(
            folder,
            "bronze_payment",
            f"WITH sp AS ({SILVER_PAYMENTS_SQL}) SELECT CAST(date_trunc('month', date_prestation) AS DATE) AS mois, count(*) AS n, "
            "count(DISTINCT numero_individu) AS d FROM sp WHERE date_prestation IS NOT NULL GROUP BY 1",
        )
    }
    got = {r["mois"]: (r["nb_payments"], r["approx_beneficiaries"]) for r in R.approx_monthly_beneficiaries(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, (n, d) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - d) <= 0.05 * d


def test_amount_quantiles_rank_bound(spark, folder):
    amounts = defaultdict(list)
    for r in table(folder, "bronze_payment", f"WITH sp AS ({SILVER_PAYMENTS_SQL}) SELECT type_prestation, montant_prestation FROM sp WHERE is_type_valide AND montant_prestation IS NOT NULL"):
        amounts[r["type_prestation"]].append(float(r["montant_prestation"]))
    got = {r["type_prestation"]: r for r in R.amount_quantiles_by_type(spark, folder).collect()}
    assert set(got) == set(amounts)
    for t, xs in amounts.items():
        assert got[t]["n_payments"] == len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            below = sum(x < v for x in xs) / len(xs)
            at_or_below = sum(x <= v for x in xs) / len(xs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01

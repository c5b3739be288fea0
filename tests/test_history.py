"""Permit history: one snapshot run, and the replay checked against a brute-force loop over runs."""

import datetime as dt
import random

from audra.operators.history import open_history, replay_history, scd2_snapshot, state_at

UTC = dt.timezone.utc
DDL = "id bigint, numero_individu string, permis string, date_debut date, date_fin date, _ingested_at timestamp, _source_system string, _batch_id string"
T0 = dt.datetime(2025, 1, 1, 4, tzinfo=UTC)


def made_up_rows(seed=7, n=120):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        pid = rnd.randint(1, 12)
        stamp = T0 + dt.timedelta(hours=rnd.randint(-10, 60), minutes=rnd.choice([0, 7, 59]))
        if rnd.random() < 0.05:
            stamp = None
        permis = rnd.choice(["B", "C", "N", None])
        start = dt.date(2024, 1, rnd.randint(1, 3))
        end = rnd.choice([None, dt.date(2025, 12, 31)])
        rows.append((pid, f"IND-{pid % 5}", permis, start, end, stamp, "postgres_src", rnd.choice(["b1", "b2"])))
    return rows


def brute_force(rows, first, last, step_h=4):
    def key(r):
        return tuple((x is not None, x) for x in (r[5], r[7], r[1], r[2], r[3], r[4], r[6]))

    history = {}
    t = first
    while t <= last:
        visible = [r for r in rows if r[5] is not None and r[5] < t]
        state = {}
        for r in visible:
            if r[0] not in state or key(r) > key(state[r[0]]):
                state[r[0]] = r
        for pid, r in state.items():
            versions = history.setdefault(pid, [])
            tracked = (r[2], r[3], r[4])
            if not versions or versions[-1][1] != tracked:
                if versions:
                    versions[-1][3] = t
                versions.append([r[1], tracked, t, None])
        t += dt.timedelta(hours=step_h)
    out = set()
    for pid, versions in history.items():
        for person, tracked, frm, to in versions:
            out.add((pid, person, *tracked, frm, to))
    return out


def test_replay_equals_brute_force(spark):
    rows = made_up_rows()
    last = T0 + dt.timedelta(hours=48)
    df = spark.createDataFrame(rows, DDL)
    got = replay_history(df, "id", ("permis", "date_debut", "date_fin"), ("numero_individu",), T0, last, 4)
    got = {(r[0], r[1], r[2], r[3], r[4], r[5].replace(tzinfo=UTC) if r[5] else None, r[6].replace(tzinfo=UTC) if r[6] else None) for r in got.collect()}
    spark_local = {(a, b, c, d, e, f.astimezone(UTC) if f else None, g.astimezone(UTC) if g else None) for a, b, c, d, e, f, g in got}
    assert spark_local == brute_force(rows, T0, last)


def test_snapshot_is_idempotent_and_closes_changes(spark):
    rows = made_up_rows(seed=3)
    df = spark.createDataFrame(rows, DDL)
    cols = ["id", "numero_individu", "permis", "date_debut", "date_fin"]
    t1, t2 = T0 + dt.timedelta(hours=10), T0 + dt.timedelta(hours=40)
    hist = open_history(state_at(df, ["id"], t1).select(*cols), t1)
    once = scd2_snapshot(hist, state_at(df, ["id"], t2).select(*cols), "id", ["permis", "date_debut", "date_fin"], t2).cache()
    twice = scd2_snapshot(once, state_at(df, ["id"], t2).select(*cols), "id", ["permis", "date_debut", "date_fin"], t2)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    open_per_id = once.where("valid_to is null").groupBy("id").count().where("count > 1").count()
    assert open_per_id == 0

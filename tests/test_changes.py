"""Change-message decoding and the streaming jobs, on messages built here.

The messages below are made up for the test: envelopes, a delete, a
tombstone, truncated JSON and a heartbeat.
"""

import base64
import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from audra.sources import cdc
from audra.sources.bronze import QUARANTINE, QUARANTINE_COUNTS, BronzeStore
from audra.plans.ingest import merge_current_state
from audra.sources.tables import bronze_ddl

TOPIC = "cdc.src.prestation"


def amount(cents: int) -> str:
    n = max(1, (cents.bit_length() + 8) // 8)
    return base64.b64encode(cents.to_bytes(n, "big", signed=True)).decode()


def msg(offset, value, ts_hour=0, topic=TOPIC, partition=0):
    raw = None if value is None else (value if isinstance(value, str) else json.dumps(value)).encode()
    return (b"{}", raw, topic, partition, offset, dt.datetime(2026, 6, 25, ts_hour), 0)


def image(pid, cents, day=20000):
    return {"id": pid, "numero_individu": "IND-1", "type_prestation": "LOYER", "montant_prestation": amount(cents),
            "date_debut_prestation": day, "date_fin_prestation": day + 29, "date_prestation": day + 3}


def messages(spark):
    rows = [
        msg(0, {"before": None, "after": image("P-1", 123456), "source": {"ts_ms": 1782786084273}, "op": "c"}),
        msg(1, {"payload": {"before": None, "after": image("P-2", -5000), "source": {"ts_ms": 1}, "op": "u"}}, 1),
        msg(2, {"before": {"id": "P-1"}, "after": None, "op": "d"}, 2),
        msg(3, None),
        msg(4, '{"before":null,"after":{"id":"P-3"', 3),
        msg(5, "heartbeat", 3),
        msg(6, {"before": None, "after": image("P-1", 100), "op": "u"}, 4),
    ]
    return spark.createDataFrame(rows, cdc.MESSAGE_SCHEMA)


def test_decode_envelopes_decimals_dates(spark):
    out = {r["offset"]: r for r in cdc.decode_payment_changes(messages(spark)).collect()}
    assert sorted(out) == [0, 1, 2, 6]
    assert out[0]["montant_prestation"] == Decimal("1234.56") and out[0]["op"] == "c"
    assert out[0]["date_prestation"] == dt.date(1970, 1, 1) + dt.timedelta(days=20003)
    assert out[1]["montant_prestation"] == Decimal("-50.00")
    assert out[2]["id"] == "P-1" and out[2]["montant_prestation"] is None and out[2]["op"] == "d"
    assert out[0]["source_ts"] is not None


def test_unparsable_are_kept_apart(spark):
    bad = sorted(r["offset"] for r in cdc.unparsable(messages(spark)).collect())
    assert bad == [4, 5]


def test_quarantine_counts_each_load_once(spark):
    store = BronzeStore(spark, tempfile.mkdtemp(prefix="run-"))
    unreadable = cdc.unparsable(messages(spark))
    for load, rows in (("one", unreadable), ("one", unreadable), ("two", unreadable.limit(1)), ("none", unreadable.limit(0))):
        store.quarantine(rows, load)
    assert store.read(QUARANTINE).count() == 3
    assert {tuple(r) for r in store.read(QUARANTINE_COUNTS).collect()} == {("one", 2), ("two", 1), ("none", 0)}


def test_merge_latest_message_wins_and_deletes_never_remove(spark):
    bronze = spark.createDataFrame(
        [("P-1", "IND-1", "LOYER", Decimal("1.00"), None, None, None, dt.datetime(2026, 7, 1), "postgres_src", "b1"),
         ("P-9", "IND-2", "LOYER", Decimal("2.00"), None, None, None, None, "postgres_src", "b1")],
        "id string, numero_individu string, type_prestation string, montant_prestation decimal(12,2), date_debut_prestation date, "
        "date_fin_prestation date, date_prestation date, _ingested_at timestamp, _source_system string, _batch_id string",
    )
    got = {r["id"]: r["montant_prestation"] for r in merge_current_state(bronze, messages(spark)).collect()}
    assert got == {"P-1": Decimal("1.00"), "P-2": Decimal("-50.00"), "P-9": Decimal("2.00")}


def test_merge_compares_versions_only_after_they_are_dealt_by_id(spark):
    row = ("LOYER", Decimal("1.00"), None, None, None, dt.datetime(2026, 7, 1), "postgres_src", "b1")
    # One id twice with equal stamps: the greater person key wins.
    bronze = spark.createDataFrame([("P-8", "IND-1", *row), ("P-8", "IND-2", *row), (None, "IND-3", *row)], bronze_ddl("bronze_payment"))
    merged = merge_current_state(bronze, messages(spark))
    assert {r["id"]: r["numero_individu"] for r in merged.collect()}["P-8"] == "IND-2"
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    before_exchange = plan[plan.index("Exchange hashpartitioning(id") :]
    assert "Aggregate" not in before_exchange and "Sort" not in before_exchange
    assert "Aggregate" in plan


def test_only_complete_objects_are_read_and_oversized_amounts_are_null(spark):
    from audra.sources import cdc

    # Made-up message values, several of them damaged on purpose.
    good = ['{"op":"c"}', ' {"op":"c"}', '{"op":"c"}\n', '{"op":"c"}\t ', '{"a":{"b":[1,2]}}']
    bad = ['{"op":"c"} {"x":1}', '{"op":"c"} junk}', '{"op":"c"', "[1]", "7", '"{}"', "", '{"a":1},{"b":2}', '{"a":1}]']
    rows = [(None, bytearray(v.encode()), "t", 0, k, None, 0) for k, v in enumerate(good + bad)]
    read = cdc.parse(spark.createDataFrame(rows, cdc.MESSAGE_SCHEMA)).selectExpr("offset", "_json is not null as ok").collect()
    assert [r.ok for r in sorted(read, key=lambda r: r.offset)] == [True] * len(good) + [False] * len(bad)
    amounts = spark.createDataFrame([("AQID",), ("AQIDBAUGBwgJ",)], "v string").select(cdc.decode_decimal("v")).collect()
    assert [str(r[0]) for r in amounts] == ["660.51", "None"]


def test_reordered_csv_header_fails_the_load(spark, tmp_path):
    from audra.plans.ingest import load_typed_csv

    (tmp_path / "a.csv").write_text("name,id\nMarie,1\n")  # made up
    with pytest.raises(Exception, match="header"):
        load_typed_csv(spark, str(tmp_path / "a.csv"), "id string, name string").collect()

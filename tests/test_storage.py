"""An upsert into a bucketed table rewrites only what it touches and keeps the row that ranks highest."""

import tempfile

from audra.sources.storage import BucketedTable, buckets_for

DDL = "id string, rank long, value string"


def table_of(spark, rows, buckets=8):
    table = BucketedTable(spark, f"{tempfile.mkdtemp(prefix='run-')}/state", "id")
    table.replace(spark.createDataFrame(rows, DDL), buckets)
    return table


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_upsert_keeps_the_highest_rank_per_key(spark):
    table = table_of(spark, [("a", 5, "old"), ("b", 5, None), (None, 1, "no key")])
    changes = [("a", 6, "newer"), ("a", 7, "newest"), ("b", 4, "late"), ("c", 1, "first"), (None, 9, "no key")]
    table.upsert(spark.createDataFrame(changes, DDL), "rank")
    want = [("a", 7, "newest"), ("b", 5, None), ("c", 1, "first")]
    assert content(table) == want
    table.upsert(spark.createDataFrame(changes, DDL), "rank")
    assert content(table) == want


def test_untouched_buckets_keep_their_files(spark):
    table = table_of(spark, [(str(k), 0, "x") for k in range(200)])
    before = set(table.read().inputFiles())
    assert len(before) == 8
    assert table.upsert(spark.createDataFrame([("17", 1, "y")], DDL), "rank") == 1
    after = set(table.read().inputFiles())
    assert len(before & after) == 7 and len(after) == 8
    assert content(table) == sorted([(str(k), int(k == 17), "y" if k == 17 else "x") for k in range(200)])


def test_without_changes_the_version_stays(spark):
    table = table_of(spark, [("a", 1, "x")])
    version = table.versions.current_version()
    assert table.upsert(spark.createDataFrame([(None, 2, "no key")], DDL), "rank") == 0
    assert table.versions.current_version() == version


def test_an_empty_table_takes_changes(spark):
    table = table_of(spark, [])
    assert content(table) == []
    table.upsert(spark.createDataFrame([("a", 1, "x")], DDL), "rank")
    assert content(table) == [("a", 1, "x")]


def test_only_versions_without_a_bucket_in_use_are_dropped(spark):
    table = table_of(spark, [("a", 1, "x")], buckets=1)
    first = table.versions.current_version()
    table.upsert(spark.createDataFrame([("a", 2, "y")], DDL), "rank")
    assert table.drop_unused_versions() == []
    fs, folder = table.versions._folder(f"versions/{first}")
    assert not fs.exists(folder)
    assert content(table) == [("a", 2, "y")]


def test_number_of_buckets_follows_the_rows():
    assert [buckets_for(n) for n in (0, 1, 1_000_000, 1_000_001, 10**9)] == [1, 1, 1, 2, 1000]

"""Table storage on plain Parquet: appends by batch, and versioned tables that switch at once.

Parquet directories cannot be overwritten while they are read, and an
overwrite deletes the old files before the new ones exist.  A
:class:`VersionedTable` therefore writes every build to its own version
folder and then creates an empty file that names it; readers take the newest
such file, so they see either the previous or the new version in full.  Retried appends reuse their
batch id, and dynamic partition overwrite replaces only that batch.  A
:class:`BucketedTable` keeps one row per key and writes only what an upsert touches.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audra.functions.columns import utc_timestamp


def stamp_ingestion(df: DataFrame, system: str, batch_id: str, at: dt.datetime) -> DataFrame:
    """Adds the three trace columns ``_ingested_at``, ``_source_system`` and ``_batch_id``."""
    return df.withColumns(
        {"_ingested_at": utc_timestamp(at), "_source_system": F.lit(system), "_batch_id": F.lit(batch_id)}
    )


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column descriptions as column metadata; Parquet keeps them with the schema."""
    for name, text in comments.items():
        if name in df.columns:
            df = df.withMetadata(name, {**df.schema[name].metadata, "comment": text})
    return df


class VersionedTable:
    """A table whose readers switch from one complete version to the next at once.

    A version may hold several tables as named parts, which are then published
    together, or one folder per load.
    """

    # Version folders that this process made; no others are ever deleted.
    _made: set[str] = set()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folder(self, name: str):
        """Hadoop file system and path of a folder of this table."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def current_version(self) -> str | None:
        """The published version; None only where nothing was published yet."""
        fs, folder = self._folder("_published")
        if not fs.exists(folder):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max(names).split("_", 1)[1] if names else None

    def read(self, schema: T.StructType | str | None = None, part: str = "") -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.read_version(v, schema, part)

    def read_version(self, version: str, schema: T.StructType | str | None = None, part: str = "") -> DataFrame:
        """A version by name, published or not."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.path}/versions/{version}/{part}".rstrip("/"))

    def stage(self, df: DataFrame, version: str | None = None, partition_by: tuple[str, ...] = (), part: str = "") -> str:
        """Write ``df`` as a new, not yet visible version, or as a part of ``version``; returns its name.

        ``partition_by`` columns become folders, so readers filtering on them
        prune whole partitions.
        """
        if version is None:
            version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            self._made.add(f"{self.path}/versions/{version}")
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/versions/{version}/{part}".rstrip("/"))
        return version

    def append(self, df: DataFrame, load_id: str) -> None:
        """Add one load to the current version; a retry with the same ``load_id`` replaces only itself."""
        current = self.current_version()
        version = self.stage(df, current, part=f"load={load_id}")
        if current is None:
            self.publish(version)

    def publish(self, version: str) -> None:
        """Make ``version`` the one readers see, by creating one empty file."""
        fs, marker = self._folder(f"_published/{time.time_ns():020d}_{version}")
        if not fs.createNewFile(marker):
            raise RuntimeError(f"version {version} could not be published")

    def discard(self, version: str) -> bool:
        """Delete a version that this process made and readers do not see; tells whether it did."""
        name = f"{self.path}/versions/{version}"
        if name not in self._made or version == self.current_version():
            return False
        fs, folder = self._folder(f"versions/{version}")
        fs.delete(folder, True)
        self._made.discard(name)
        return True

    def drop_old_versions(self) -> list[str]:
        """Delete every version but the current one; returns those that another process made, which stay."""
        fs, folder = self._folder("versions")
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        current = self.current_version()
        return [name for name in names if name != current and not self.discard(name)]

    def describe(self, text: str) -> None:
        """Store the table's description beside its versions."""
        self.spark.createDataFrame([(text,)], "d string").coalesce(1).write.mode("overwrite").text(f"{self.path}/_description")

    def description(self) -> str | None:
        try:
            rows = self.spark.read.text(f"{self.path}/_description").collect()
        except Exception:
            return None
        return rows[0][0] if rows else None

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write a complete new version, then switch readers to it."""
        v = self.stage(df, partition_by=partition_by)
        self.publish(v)
        return v


BUCKET = "_bucket"
BUCKET_ROWS = 1_000_000


def buckets_for(rows: int) -> int:
    """How many buckets keep each at about BUCKET_ROWS rows."""
    return max(1, -(-rows // BUCKET_ROWS))


class BucketedTable:
    """A table of one row per key, in buckets by the key's hash, of which an upsert rewrites only those with changes.

    Each version lists, for every bucket, the version whose files hold it, so
    readers switch at once and untouched buckets are neither read nor written.
    Rows without a key are not kept.  The number of buckets is fixed by :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.key = key
        self.versions = VersionedTable(spark, path)

    def replace(self, df: DataFrame, buckets: int) -> None:
        """Publish ``df``, which has each key once at most, as the whole table."""
        self._publish(df.where(F.col(self.key).isNotNull()), {"buckets": buckets, "schema": df.schema.json(), "held": {}})

    def read(self) -> DataFrame | None:
        """All rows; None only where nothing was published yet."""
        listing = self._listing()
        return None if listing is None else self._rows(listing, listing["held"])

    def upsert(self, changes: DataFrame, rank: str) -> int:
        """Let each row of ``changes`` replace the one with its key if it is greater by column ``rank``.

        Returns the number of buckets rewritten; without changes the published version stays.
        """
        listing = self._listing()
        if listing is None:
            raise ValueError("the table has no rows to merge into; publish its first version with replace()")
        changes = changes.where(F.col(self.key).isNotNull())
        # At most one row for each bucket.
        touched = [str(row[0]) for row in changes.select(self._bucket(listing)).distinct().collect()]
        if not touched:
            return 0
        rows = self._rows(listing, touched).unionByName(changes)
        values = [name for name in rows.columns if name not in (self.key, rank)]
        best = rows.groupBy(self.key).agg(F.max(F.struct(rank, *values)).alias("_best"))
        self._publish(best.select(*[F.col(name if name == self.key else f"_best.{name}") for name in rows.columns]), listing)
        return len(touched)

    def drop_unused_versions(self) -> list[str]:
        """Delete versions that hold no bucket of the published one; returns those that another process made, which stay."""
        fs, folder = self.versions._folder("versions")
        listing = self._listing()
        if listing is None:
            return []
        used = {self.versions.current_version(), *listing["held"].values()}
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return [name for name in names if name not in used and not self.versions.discard(name)]

    def _bucket(self, listing: dict) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(listing["buckets"])).cast("int").alias(BUCKET)

    def _rows(self, listing: dict, buckets: Iterable[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(listing["schema"]))
        held = listing["held"]
        paths = [f"{self.versions.path}/versions/{held[bucket]}/{BUCKET}={bucket}" for bucket in buckets if bucket in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _listing(self) -> dict | None:
        version = self.versions.current_version()
        if version is None:
            return None
        fs, path = self.versions._folder(f"versions/{version}/_buckets.json")
        file = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def _publish(self, rows: DataFrame, listing: dict) -> None:
        """Write ``rows`` as new files of their buckets, and publish these with the other buckets of ``listing``."""
        version = self.versions.stage(rows.withColumn(BUCKET, self._bucket(listing)).repartition(BUCKET), partition_by=(BUCKET,))
        fs, folder = self.versions._folder(f"versions/{version}")
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        written = {name.split("=")[1]: version for name in names if name.startswith(f"{BUCKET}=")}
        file = fs.create(self.versions._folder(f"versions/{version}/_buckets.json")[1])
        try:
            file.write(bytearray(json.dumps(listing | {"held": listing["held"] | written}).encode()))
        finally:
            file.close()
        self.versions.publish(version)

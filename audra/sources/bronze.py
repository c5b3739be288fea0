"""The bronze layer as one store that batch loads, the change stream, builds and erasure share.

Every table is a :class:`~audra.sources.storage.VersionedTable` whose current
version has one folder per load.  Loads are appended to it; only an erasure writes
a new version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.sources import cdc
from audra.sources.storage import VersionedTable
from audra.sources.tables import BRONZE_TABLES, bronze_ddl, read_table

# Place of a row in the change topic; null for rows of batch loads.
POSITION = "_position"
POSITION_DDL = f"{POSITION} struct<timestamp: timestamp, partition: int, offset: bigint>"
QUARANTINE = "cdc_quarantine"
QUARANTINE_COUNTS = "cdc_quarantine_counts"
DDL = {
    **{table: f"{bronze_ddl(table)}, {POSITION_DDL}" for table in BRONZE_TABLES},
    QUARANTINE: "topic string, partition int, offset bigint, timestamp timestamp, value binary, numero_individu string, _batch_id string",
    QUARANTINE_COUNTS: "_batch_id string, unparsable bigint",
}


class BronzeStore:
    """Bronze tables, and unreadable change messages, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def append(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Append one batch or micro-batch; a retry with the same ``load_id`` replaces exactly that load."""
        self.table(name).append(rows, load_id)

    def append_tables(self, data_dir: str, load_id: str) -> None:
        """Append the bronze tables of a data folder, one load each."""
        for name in BRONZE_TABLES:
            self.append(name, read_table(self.spark, data_dir, name), load_id)

    def quarantine(self, unreadable: DataFrame, load_id: str) -> None:
        """Keep change messages that cannot be read, and how many this load had; a retry replaces both."""
        kept = unreadable.select("topic", "partition", "offset", "timestamp", "value", cdc.person_in_text().alias("numero_individu"), F.lit(load_id).alias("_batch_id"))
        self.append(QUARANTINE, kept, load_id)
        stored = self.read(QUARANTINE).where(F.col("_batch_id") == load_id)
        self.append(QUARANTINE_COUNTS, stored.agg(F.count(F.lit(1)).alias("unparsable")).select(F.lit(load_id).alias("_batch_id"), "unparsable"), load_id)

    def read(self, name: str) -> DataFrame:
        """All loads of a table; no rows where nothing was loaded yet."""
        rows = self.table(name).read(f"{DDL[name]}, load string")
        return self.spark.createDataFrame([], DDL[name]) if rows is None else rows.drop("load")

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in BRONZE_TABLES}

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Replace a table's rows load by load and delete the previous versions.

        Nothing may be appended meanwhile.  Returns versions made by other processes, which are left to delete.
        """
        table = self.table(name)
        rows = table.read(f"{DDL[name]}, load string")
        if rows is None:
            return []
        table.replace(change(rows), partition_by=("load",))
        return table.drop_old_versions()

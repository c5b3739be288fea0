"""Turn raw documents into packed training sequences, one stage after the other.

Every stage takes the documents that the one before it kept.  ``run`` writes
each stage's result as Parquet below the shared checkpoint folder and reads it
again, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm import jaccard, lines, mixing, packing, quality
from audra.session import cut_lineage
from audra.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and read like the trusted ones."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.judge(docs, model).filter("kept").select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; what has no words left goes."""
    return lines.deduplicate_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose sets of 5-word shingles are at least 80 % alike."""
    found = jaccard.near_duplicates(docs, words=5, percent=80).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every copy of a document that the mix takes."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs

"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as written Parquet: junk goes, then
toxic documents, then all but one of each group of near-duplicates; what is
left is packed.

Rows are told apart by keys of the pipeline's own, so documents that share an id, or
have none, are judged each. Null and empty texts are no junk and not toxic as far as
labels don't say otherwise; being equal, one of them stays. An empty table gives an
empty packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm import packing, quality, simhash, toxicity
from practicelab.llm.tables import read
from practicelab.llm.word_encoder import default_model
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours do not vote them junk."""
    ship_package(spark)
    model = quality.learn_quality(docs, read(spark, sf_dir, "labels", "doc_id", "quality"))
    return docs.where(quality.quality_score(spark, model)("text") >= 0.3)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    ship_package(spark)
    model = toxicity.learn_toxicity(docs, read(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity.toxicity(spark, model)("text")["score"] < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each near-duplicate group, in the order in which the rows are stored."""
    row = "row"
    while row in docs.columns:
        row += "_"
    # Written, as numbers may differ when the rows are read again.
    numbered = write_table(docs.withColumn(row, F.monotonically_increasing_id()), f"{new_run_dir(spark, 'corpus')}/numbered")
    numbered = spark.read.parquet(numbered)
    groups = simhash.near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents in training sequences of 2048 tokens."""
    return packing.pack(docs.select("doc_id", "text"), default_model())


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packing."""
    folder = new_run_dir(spark, "corpus")
    kept = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        kept = spark.read.parquet(write_table(stage(spark, kept, sf_dir), f"{folder}/{name}"))
    return kept

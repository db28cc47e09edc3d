"""Groups of equal texts by naming their blocks: exact, whatever hashes collide.

Texts are cut into blocks of a fixed size. The distinct blocks are sorted and
numbered, which gives each one name. Names of adjacent blocks are then paired, the
distinct pairs are numbered in the same way, and so on until each text has a single
name. Two texts of as many blocks are equal exactly when those names are.

Only distinct blocks are moved whole, once. Texts look up their blocks' names by a
hash; blocks that share it with a different one are kept apart by their content.
From there on, rows hold numbers only, and no step gathers a group of equal texts.

Everything is column expressions: no Python runs on the executors. Null texts are
empty, and equal to empty ones. Rows with repeated or null ids count one each; of
rows that share both the largest id and the text, one stays. An empty table gives no
rows. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.tables import read
from practicelab.sources.publish import new_run_dir, write_table

#: Bytes of text in a block.
BLOCK = 1024


def blocks(text: Column, size: int) -> Column:
    """A text's bytes in slices of ``size``; an empty text is one empty slice."""
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def number_blocks(contents: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Names of distinct blocks from ``hashed, block``: ``hashed, name`` and, for hashes of several blocks, ``hashed, block, name``."""
    spark = contents.sparkSession
    distinct = contents.groupBy("hashed").agg(F.sort_array(F.collect_set("block")).alias("contents")).sortWithinPartitions("hashed")
    single = F.size("contents") == 1
    names = distinct.select("hashed", single.alias("single"), F.explode("contents").alias("block"))
    names = names.select("hashed", "single", F.when(~F.col("single"), F.col("block")).alias("block"), F.monotonically_increasing_id().alias("name"))
    names = spark.read.parquet(write_table(names, f"{folder}/blocks"))
    # Almost always empty. In a table of its own, its size is known when joins are planned.
    shared = spark.read.parquet(write_table(names.where("not single").select("hashed", "block", F.col("name").alias("own_name")), f"{folder}/shared-hashes"))
    return names.where("single").select("hashed", "name"), shared


def name_pairs(named: DataFrame) -> DataFrame:
    """Names of each two adjacent places of ``row, n_blocks, place, name``; a last one without a neighbour is a pair with -1."""
    left = F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left")
    right = F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")
    pairs = named.groupBy("row", "n_blocks", F.floor(F.col("place") / 2).alias("place")).agg(left, right)
    numbers = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right").withColumn("name", F.monotonically_increasing_id())
    return pairs.join(numbers, ["left", "right"]).select("row", "n_blocks", "place", "name")


def name_texts(docs: DataFrame, text: str, folder: str, size: int = BLOCK) -> DataFrame:
    """Add ``n_blocks, name`` to each row: rows have both in common exactly if their ``text`` is equal.

    ``text`` itself, which must not be null, is dropped. Steps are written to ``folder``.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c != text]
    raw = docs.withColumn("_bytes", F.encode(text, "UTF-8"))
    contents = raw.select(F.explode(blocks(F.col("_bytes"), size)).alias("block")).select(F.xxhash64("block").alias("hashed"), "block")
    names, shared = number_blocks(contents, folder)

    rows = raw.select(*others, "_bytes", F.monotonically_increasing_id().alias("row"))
    placed = rows.select(*others, "row", F.ceil(F.greatest(F.length("_bytes"), F.lit(1)) / size).alias("n_blocks"), F.posexplode(blocks(F.col("_bytes"), size)).alias("place", "block"))
    placed = placed.withColumn("hashed", F.xxhash64("block")).join(shared, ["hashed", "block"], "left").drop("block")
    placed = spark.read.parquet(write_table(placed, f"{folder}/rows"))
    named = placed.join(names, "hashed", "left").select("row", "n_blocks", "place", F.coalesce("own_name", "name").alias("name"))
    named = spark.read.parquet(write_table(named, f"{folder}/names-0"))

    longest = named.agg(F.max("n_blocks")).first()[0] or 1
    done = named.where("n_blocks = 1")
    for turn in range(1, (longest - 1).bit_length() + 1):
        named = named.where(F.col("n_blocks") > 1 << turn - 1)
        named = spark.read.parquet(write_table(name_pairs(named), f"{folder}/names-{turn}"))
        done = done.unionByName(named.where(F.col("n_blocks") <= 1 << turn))
    done = done.select("row", "name")
    return placed.where("place = 0").select(*others, "row", "n_blocks").join(done, "row")


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other letter as it is."""
    only_ascii = F.length(text) == F.octet_length(text)  # for such texts, lower() does the same much faster
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def keep_one_of_each_text(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """For every row of ``doc_id, text``: which row of its text stays, texts being equal but for the case of A to Z.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The row with the largest id stays.
    """
    run = new_run_dir(docs.sparkSession, "same-text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text", lower_ascii(F.col("text")))
    named = name_texts(docs.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)), "text", run, block)
    named = docs.sparkSession.read.parquet(write_table(named, f"{run}/named"))
    groups = named.groupBy("n_blocks", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    groups = docs.sparkSession.read.parquet(write_table(groups, f"{run}/groups"))  # read as it is, a join can split large groups
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return keep_one_of_each_text(read(spark, root, "documents", "doc_id", "text"))

"""A Merkle tree over a dataset, stored in blocks, that proves single rows unchanged.

Leaves are digests of whole rows, in the order of their key within each group. Every two
consecutive nodes are hashed into one until a group has a single digest, and the groups'
digests are hashed in the same way into the dataset's. A node without a neighbour is
hashed alone.

A tree is stored as a table of aligned subtrees of :data:`HEIGHT` levels. Their roots are
the leaves of the next table, so each is about a thousand times smaller than the one
before. Inside a block, nodes lie in van Emde Boas order: the levels are split at half
their height, the upper half is stored first, then each lower subtree, all by the same
rule. The path from a leaf to the root thus stays within a few short stretches, and where
a node lies follows from its level and number alone.

Null fields count as ``-``. Rows with repeated or null keys are leaves each, null keys
first; a null group is a group and comes first. An empty table has no groups and no rows.
Columns that are not named here are not read.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.tables import read
from practicelab.operators.numbering import dense_number
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

#: Levels of hashing in a stored block, which has up to 2 ** HEIGHT leaves.
HEIGHT = 10
#: A digest in hexadecimal text, as it is hashed.
DIGEST = "S64"
BLOCKS = "tree long, size long, block long, height int, root string, subtree binary"


def digest(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


@lru_cache(None)
def addresses(height: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a full tree of ``height`` + 1 levels are stored: an array for each level, from the root down."""
    if height == 0:
        return (np.zeros(1, np.int64),)
    upper = (height + 1) // 2
    top, bottom = addresses(upper - 1), addresses(height - upper)
    firsts = 2**upper - 1 + (2 ** len(bottom) - 1) * np.arange(2**upper)
    return (*top, *((firsts[:, None] + level).ravel() for level in bottom))


def store_subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """The nodes over up to 2 ** ``height`` leaves, each at its address; places without a node are empty."""
    nodes, level = np.zeros(2 ** (height + 1) - 1, DIGEST), leaves.tolist()
    for places in reversed(addresses(height)):
        nodes[places[: len(level)]] = level
        level = [digest(b"".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return nodes


def siblings(nodes: np.ndarray, height: int, leaves: np.ndarray) -> np.ndarray:
    """The neighbour of each node on the paths of ``leaves``, from the bottom up; empty where there is none."""
    places = addresses(height)
    found = [nodes[places[height - up][leaves >> up ^ 1]] for up in range(height)]
    return np.stack(found, 1) if found else np.zeros((len(leaves), 0), DIGEST)


def store_level(leaves: DataFrame, path: str) -> DataFrame:
    """Write the blocks over ``tree, size, number, digest``; a tree's ``size`` leaves are numbered from 0."""

    def store(rows: pa.Table) -> pa.Table:
        tree, size, block = (rows.column(c)[0].as_py() for c in ("tree", "size", "block"))
        height = min(HEIGHT, (size - 1).bit_length())
        ordered = np.array(rows.column("digest").take(pa.array(np.argsort(rows.column("number").to_numpy()))).to_pylist(), DIGEST)
        nodes = store_subtree(ordered, height)
        return pa.table({
            "tree": [tree], "size": [size], "block": [block], "height": pa.array([height], pa.int32()), "root": [nodes[0].decode()], "subtree": [nodes.tobytes()],
        })

    rows = leaves.select("tree", "size", "number", "digest", F.shiftright("number", HEIGHT).alias("block"))
    return leaves.sparkSession.read.parquet(write_table(rows.groupBy("tree", "block").applyInArrow(store, BLOCKS), path))


def store_trees(leaves: DataFrame, folder: str) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The leaves and blocks of every table, the largest first, and each tree's ``tree, root``."""
    levels, roots = [], None
    while not levels or not leaves.isEmpty():
        blocks = store_level(leaves, f"{folder}/blocks-{len(levels)}")
        levels.append((leaves, blocks))
        done = F.col("size") <= 1 << HEIGHT
        ended = blocks.where(done).select("tree", "root")
        roots = ended if roots is None else roots.unionByName(ended)
        upper_size = F.ceil(F.col("size") / (1 << HEIGHT)).alias("size")
        leaves = blocks.where(~done).select("tree", upper_size, F.col("block").alias("number"), F.col("root").alias("digest"))
    return levels, roots


def paths(levels: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Add to the leaves of the first table their ``path``: all siblings up to their tree's root, ``''`` for none."""

    def climb(leaves: pa.Table, block: pa.Table) -> pa.Table:
        height, above = block.column("height")[0].as_py(), np.array(block.column("above")[0].as_py(), DIGEST)
        nodes = np.frombuffer(block.column("subtree")[0].as_py(), DIGEST)
        own = siblings(nodes, height, leaves.column("number").to_numpy() & (1 << HEIGHT) - 1)
        whole = np.concatenate([own, np.broadcast_to(above, (len(own), len(above)))], 1)
        ends = np.arange(len(whole) + 1, dtype=np.int32) * whole.shape[1]
        path = pa.ListArray.from_arrays(ends, pa.array(whole.ravel().tolist(), pa.binary()).cast(pa.string()))
        return leaves.drop_columns(["block"]).append_column("path", path)

    found = None
    for leaves, blocks in reversed(levels):
        if found is None:
            blocks = blocks.withColumn("above", F.array().cast("array<string>"))
        else:
            upper = found.select("tree", F.col("number").alias("block"), F.col("path").alias("above"))
            blocks = blocks.join(upper, ["tree", "block"], "left").withColumn("above", F.coalesce("above", F.array().cast("array<string>")))
        placed = leaves.withColumn("block", F.shiftright("number", HEIGHT)).groupBy("tree", "block")
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
        found = placed.cogroup(blocks.groupBy("tree", "block")).applyInArrow(climb, f"{kinds}, path array<string>")
    return found


def fold(leaf: Column, number: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to; the number's bits tell on which side each sibling is."""

    def step(at: Column, sibling: Column) -> Column:
        both = F.when(at["number"] % 2 == 1, F.concat(sibling, at["digest"])).otherwise(F.concat(at["digest"], sibling))
        return F.struct(F.sha2(both.cast("binary"), 256).alias("digest"), F.shiftright(at["number"], 1).alias("number"))

    return F.aggregate(path, F.struct(leaf.alias("digest"), number.cast("long").alias("number")), step)["digest"]


def prove(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Store the tree over ``rows``, which have a ``digest``, and add what proves each row to be in it.

    Added are ``subroot`` and ``root``, the digests of the row's group and of all rows, and
    for :func:`proof` and :func:`folded_root` the row's ``number`` in its group and ``path``,
    and the group's ``group_number`` and ``group_path``.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "merkle")
    ship_package(spark)
    columns = rows.columns
    numbered = dense_number(rows, [F.asc_nulls_first(group), F.asc_nulls_first(key), "digest"], "at")
    groups = numbered.groupBy(group).agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    # Written first, so that joins are planned by its known size: one row for each group.
    groups = spark.read.parquet(write_table(dense_number(groups, ["tree"], "group_number").withColumnRenamed(group, "_group"), f"{folder}/groups"))
    leaves = numbered.join(groups, numbered[group].eqNullSafe(groups["_group"])).withColumn("number", F.col("at") - F.col("tree"))
    leaves = spark.read.parquet(write_table(leaves.select("tree", "size", "number", *columns), f"{folder}/leaves"))

    levels, subroots = store_trees(leaves, f"{folder}/rows")
    tops = groups.join(subroots, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"), F.col("group_number").alias("number"), F.col("root").alias("digest"), F.col("tree").alias("group_tree")
    )
    tops = spark.read.parquet(write_table(tops, f"{folder}/subroots"))
    top_levels, whole = store_trees(tops, f"{folder}/groups-tree")
    root = whole.first()
    top_paths = paths(top_levels).select(
        F.col("group_tree").alias("tree"), F.col("number").alias("group_number"), F.col("path").alias("group_path"), F.col("digest").alias("subroot")
    )
    top_paths = spark.read.parquet(write_table(top_paths, f"{folder}/group-paths"))
    found = paths(levels).join(top_paths, "tree")
    return found.select(*columns, "number", "path", "group_number", "group_path", "subroot", F.lit(root and root["root"]).alias("root"))


def proof() -> Column:
    """All siblings that a row's verifier needs, in order, as one text."""
    return F.concat(F.array_join("path", ""), F.array_join("group_path", ""))


def folded_root(leaf: Column) -> Column:
    """The dataset's digest as it follows from a row's digest and its proof."""
    return fold(fold(leaf, F.col("number"), F.col("path")), F.col("group_number"), F.col("group_path"))


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field's length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the tree over all of them, one in seven after its length was tampered with."""
    docs = read(spark, root, "documents", "doc_id", "source", "lang", "n_chars", "text")
    first, last = [F.col(c) for c in ("doc_id", "source", "lang")], F.col("text")
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", row_digest(*first, F.col("n_chars"), last).alias("digest"),
        F.when(tampered, row_digest(*first, F.col("n_chars") + 1, last)).alias("presented"),
    )
    proven = prove(rows, "lang", "doc_id").withColumn("folded_root", folded_root(F.coalesce("presented", "digest")))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof().cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )

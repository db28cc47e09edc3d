"""Comment forests: root, depth and path of every placed comment.

A comment's parent is valid when it names a live comment on the same question.
Comments without a parent are roots; comments with an invalid parent become
roots flagged as orphans; comments whose parent chain never reaches a root
(cycles, and replies below them) are left out.

Paths are resolved by pointer jumping: every unresolved comment holds an
ancestor and the id segment below it, and each round replaces the ancestor by
the ancestor's own ancestor, doubling the distance covered. A chain of depth D
resolves in about log2(D) rounds of one join each; the first round that
resolves nothing proves every remaining comment hangs off a cycle. Each round
is checkpointed to the session's shared checkpoint folder, so lineage stays
short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practicelab.sources.publish import checkpoint_root


def _nodes(comments: DataFrame) -> DataFrame:
    live = comments.filter(F.col("isDelete") == 0).select("id", "questionId", "parentId", "createTime")
    parents = live.select(F.col("id").alias("parentId"), F.col("questionId").alias("pq"))
    j = live.join(parents, "parentId", "left")
    valid = F.col("pq").isNotNull() & (F.col("pq") == F.col("questionId"))
    return j.select(
        "id", "questionId", "createTime",
        F.when(valid, F.col("parentId")).alias("parent"),
        (F.col("parentId").isNotNull() & ~valid).alias("isOrphan"),
    )


def place_comments(comments: DataFrame) -> DataFrame:
    """``id, questionId, parent, createTime, isOrphan, rootId, path`` of every placed live comment."""
    spark = comments.sparkSession
    checkpoint_root(spark)
    nodes = _nodes(comments).checkpoint()
    state = nodes.select(
        "id",
        F.col("parent").isNull().alias("done"),
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNull(), F.col("id")).alias("rootId"),
        F.array("id").alias("seg"),
    ).checkpoint()
    unresolved = state.filter(~F.col("done")).count()
    while unresolved:
        up = state.select(
            F.col("id").alias("anc"), F.col("done").alias("aDone"), F.col("anc").alias("aAnc"),
            F.col("rootId").alias("aRoot"), F.col("seg").alias("aSeg"),
        )
        todo = state.filter(~F.col("done")).join(up, "anc", "left")
        stepped = todo.select(
            "id",
            F.coalesce(F.col("aDone"), F.lit(False)).alias("done"),
            F.when(F.col("aDone"), F.lit(None).cast("long")).otherwise(F.col("aAnc")).alias("anc"),
            F.when(F.col("aDone"), F.col("aRoot")).alias("rootId"),
            F.when(F.col("aSeg").isNotNull(), F.concat("aSeg", "seg")).otherwise(F.col("seg")).alias("seg"),
        )
        state = state.filter(F.col("done")).unionByName(stepped).checkpoint()
        left = state.filter(~F.col("done")).count()
        if left == unresolved:
            break
        unresolved = left
    placed = state.filter(F.col("done")).select("id", "rootId", F.col("seg").alias("path"))
    return nodes.join(placed, "id")


def comment_threads(comments: DataFrame) -> DataFrame:
    """``id, questionId, rootId, depth, path, isOrphan, childIds`` per placed comment.

    ``childIds`` lists placed children by creation time, then id.
    """
    placed = place_comments(comments)
    children = placed.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("createTime", "id"))), lambda s: s["id"]).alias("childIds")
    )
    return placed.join(children, "id", "left").select(
        "id", "questionId", "rootId", (F.size("path") - 1).alias("depth"), "path", "isOrphan",
        F.coalesce(F.col("childIds"), F.array().cast("array<bigint>")).alias("childIds"),
    )


def comment_thread_stats(comments: DataFrame) -> DataFrame:
    """Per question with a live comment: live, roots, orphans, deepest depth and omitted counts."""
    placed = place_comments(comments).select("id", (F.size("path") - 1).alias("depth"), "isOrphan", "parent")
    live = comments.filter(F.col("isDelete") == 0).select("id", "questionId")
    j = live.join(placed, "id", "left")
    return j.groupBy("questionId").agg(
        F.count(F.lit(1)).alias("liveComments"),
        F.count_if(F.col("depth") == 0).alias("roots"),
        F.count_if((F.col("depth") == 0) & F.col("isOrphan")).alias("orphans"),
        F.max("depth").cast("int").alias("maxDepth"),
        F.count_if(F.col("depth").isNull()).alias("omitted"),
    )

"""What users do over time and together: weekly retention, and questions solved by the same users."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practicelab.operators.blocks import CELLS, each_pair, highest, packed
from practicelab.sources.publish import new_run_dir

DAY = 86_400_000_000
WEEK = 7 * DAY
#: Questions whose solvers are compared at a time.
BLOCK = 4096


def monday(micros: Column) -> Column:
    """The Monday (UTC) of the week of a time in microseconds since 1970, which began on a Thursday."""
    days = F.floor(micros / DAY)
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


def weekly_retention(users: DataFrame, submissions: DataFrame) -> DataFrame:
    """``cohort, week, users, active, retention``: who of a sign-up week still submits k weeks after joining.

    A user's weeks run from the moment of joining; only those that are over by the last live
    submission count. Submissions by unknown users or from before joining make nobody active.
    """
    live = submissions.where("isDelete = 0").select("userId", F.unix_micros("createTime").alias("at"))
    joined = users.select("id", F.unix_micros("createTime").alias("joined"), live.agg(F.max("at")).scalar().alias("end"))
    joined = joined.select("id", "joined", monday(F.col("joined")).alias("cohort"), F.expr(f"(end - joined) div {WEEK}").alias("weeks")).where("weeks > 0")
    observed = joined.groupBy("cohort", "weeks").agg(F.count("*").alias("users"))
    observed = observed.select("cohort", "users", F.explode(F.sequence(F.lit(0), (F.col("weeks") - 1).cast("int"))).alias("week"))
    observed = observed.groupBy("cohort", "week").agg(F.sum("users").alias("users"))

    # Seven days hold one turn of a user's week at most, so their first and last submission stand for all.
    ends = live.groupBy("userId", F.floor(F.col("at") / WEEK)).agg(F.array(F.min("at"), F.max("at")).alias("ends"))
    at = ends.select(F.col("userId").alias("id"), F.explode("ends").alias("at")).join(joined, "id").where("at >= joined")
    active = at.select("id", "cohort", "weeks", F.expr(f"cast((at - joined) div {WEEK} as int)").alias("week")).where("week < weeks").distinct()
    active = active.groupBy("cohort", "week").agg(F.count("*").alias("active"))
    count = F.coalesce("active", F.lit(0))
    return observed.join(active, ["cohort", "week"], "left").select(
        "cohort", "week", "users", count.alias("active"), (count / F.col("users")).alias("retention")
    )


def together_block(left: pa.StructArray, right: pa.StructArray, k: int | None) -> Iterator[pa.RecordBatch]:
    """``a, b, both, similarity``: the ``k`` best of the right block for each question of the left, or all after it.

    Blocks hold all distinct ``userId, questionId`` of their questions. Users who solved both are counted
    in a table of the questions' places, so a pair of questions takes one cell however many solved it.
    """
    (ids, place), (others, column) = (np.unique(side.field("questionId").to_numpy(), return_inverse=True) for side in (left, right))
    order = np.argsort(right.field("userId").to_numpy(), kind="stable")
    users, column = right.field("userId").to_numpy()[order], column[order]
    solvers, step = np.bincount(column), max(1, CELLS // len(others))
    by_question = np.argsort(place, kind="stable")
    asked, place = left.field("userId").to_numpy()[by_question], place[by_question]
    for first in range(0, len(ids), step):
        begin, end = np.searchsorted(place, (first, first + step))
        rows, own = min(step, len(ids) - first), place[begin:end] - first
        low, high = (np.searchsorted(users, asked[begin:end], side) for side in ("left", "right"))
        both = np.zeros(rows * len(others), np.int64)
        met = np.cumsum(high - low)
        at = 0
        while at < len(own):  # a bounded number of common solvers at a time
            to = max(at + 1, int(np.searchsorted(met, (met[at - 1] if at else 0) + 4 * CELLS, "right")))
            n = (high - low)[at:to]
            entry = np.arange(n.sum()) + np.repeat(low[at:to] - np.cumsum(n) + n, n)
            np.add.at(both, np.repeat(own[at:to], n) * len(others) + column[entry], 1)
            at = to
        both = both.reshape(rows, -1)
        similarity = both / (np.bincount(own, minlength=rows)[:, None] + solvers - both)
        own_ids = ids[first : first + rows, None]
        if k is None:
            row, other = np.nonzero((both > 0) & (own_ids < others))
        else:
            row, other = np.nonzero(highest(similarity, (both > 0) & (own_ids != others), k))
            best = np.lexsort((other, -similarity[row, other], row))  # equal ones by id, as ``others`` ascend
            row, other = row[best], other[best]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, other = row[kept], other[kept]
        yield pa.RecordBatch.from_pydict({
            "a": ids[first + row], "b": others[other], "both": both[row, other], "similarity": similarity[row, other],
        })


def solved_together(solved: DataFrame, k: int | None = None) -> DataFrame:
    """``a, b, both, similarity`` of each two questions (a < b) of distinct ``userId, questionId``: how many users solved both.

    With ``k``, only what can be among the ``k`` most similar of ``a``, in either order. Questions
    meet in blocks, and nothing else leaves a block.
    """
    blocks = packed(solved, "questionId", BLOCK, f"{new_run_dir(solved.sparkSession, 'solved_together')}/solved")
    return each_pair(blocks, blocks, partial(together_block, k=k), "a long, b long, both long, similarity double")


def related_questions(solved: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """``questionId, relatedId, position, solvedBoth, similarity``: the live questions most often solved by the same users.

    Similarity is the share of users who solved both among those who solved either. Questions
    that nobody solved together with another live one have no rows; equal ones go by id.
    """
    live = questions.where("isDelete = 0").select(F.col("id").alias("questionId"))
    solved = solved.select("userId", "questionId").join(live, "questionId", "left_semi")
    rows = solved_together(solved, k).select(F.col("a").alias("questionId"), F.col("b").alias("relatedId"), F.col("both").alias("solvedBoth"), "similarity")
    best = Window.partitionBy("questionId").orderBy(F.desc("similarity"), "relatedId")
    return rows.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "questionId", "relatedId", "position", "solvedBoth", "similarity"
    )

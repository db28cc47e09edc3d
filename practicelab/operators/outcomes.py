"""Graded attempts and the per-user and per-question aggregates built on them.

An *outcome* is a live submission whose judgeInfo is a JSON object with a text
``message``; it is a *success* when that message is exactly the accepted verdict.
Lenient success looks at the message only; strict success also needs
``status = 2`` (grading finished). Both definitions are used by different jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from practicelab.functions import json as J
from practicelab.schemas import ACCEPTED, DIFFICULTY_TAGS, GRADED
from practicelab.sources.publish import checkpoint_root


def attempt_outcomes(submissions: DataFrame) -> DataFrame:
    """``id, userId, questionId, status, createTime, language, message, isSuccess`` of graded attempts.

    Only the narrow columns are selected, so ``code`` is never read from the scan.
    """
    msg = J.verdict_message("judgeInfo")
    return (
        submissions.filter(F.col("isDelete") == 0)
        .select("id", "userId", "questionId", "status", "createTime", "language", msg.alias("message"))
        .filter(F.col("message").isNotNull())
        .withColumn("isSuccess", F.col("message") == F.lit(ACCEPTED))
    )


def is_strict_success() -> F.Column:
    return F.col("isSuccess") & (F.col("status") == GRADED)


def failed_attempts(outcomes: DataFrame, strict: bool = False) -> DataFrame:
    """Every failing outcome, repeats included; ``strict`` also counts successes not yet graded."""
    cond = ~is_strict_success() if strict else ~F.col("isSuccess")
    return outcomes.filter(cond)


def solved_pairs(outcomes: DataFrame) -> DataFrame:
    """``userId, questionId, firstSolved, strictSolved`` per pair with at least one success."""
    return (
        outcomes.filter(F.col("isSuccess"))
        .groupBy("userId", "questionId")
        .agg(
            F.min("createTime").alias("firstSolved"),
            F.max((F.col("status") == GRADED).cast("int")).cast("boolean").alias("strictSolved"),
        )
    )


def first_solved_from(outcomes: DataFrame, since: Column) -> DataFrame:
    """``userId, questionId`` of pairs whose first success is not before ``since``."""
    return solved_pairs(outcomes).where(F.col("firstSolved") >= since).select("userId", "questionId")


def solved_keys(outcomes: DataFrame, strict: bool) -> DataFrame:
    """Distinct ``(userId, questionId)`` solved by the lenient or the strict definition."""
    cond = is_strict_success() if strict else F.col("isSuccess")
    return outcomes.filter(cond).select("userId", "questionId").distinct()


def implicit_ratings(outcomes: DataFrame) -> DataFrame:
    """``userId, questionId, rating = 1`` per strictly solved pair, however often solved."""
    return solved_keys(outcomes, strict=True).withColumn("rating", F.lit(1))


def user_submit_stats(submissions: DataFrame) -> DataFrame:
    """Per user: all submission rows and rows whose message is the accepted verdict.

    Counts rows, not distinct questions, over every row including deleted and
    ungraded ones: the aggregate behind the public ranking page.
    """
    msg = J.verdict_message("judgeInfo")
    return submissions.groupBy("userId").agg(
        F.count(F.lit(1)).alias("submitQuestionNum"),
        F.count_if(msg == F.lit(ACCEPTED)).alias("acceptedQuestionNum"),
    )


def leaderboard(submissions: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The top ``n`` of :func:`user_submit_stats` by accepted count, ties by userId, with names.

    The aggregate is partial-then-final (map-side combine); the top-n runs as a
    ``TakeOrderedAndProject`` so only ``n`` rows per task reach the final merge,
    and the user table is cut down to those ``n`` users where it is read.
    """
    top = user_submit_stats(submissions).orderBy(
        F.col("acceptedQuestionNum").desc(), F.col("userId").asc()
    ).limit(n)
    checkpoint_root(users.sparkSession)
    top = top.checkpoint()  # used twice, counted once
    names = users.filter(F.col("isDelete") == 0).select(F.col("id").alias("userId"), "userName")
    ranked = top.join(names.join(F.broadcast(top.select("userId")), "userId", "left_semi"), "userId", "left")
    return ranked.select(
        # A window over the n kept rows only; they fit one task by construction.
        F.row_number().over(
            Window.orderBy(F.col("acceptedQuestionNum").desc(), F.col("userId").asc())
        ).alias("position"),
        "userId", "userName", "submitQuestionNum", "acceptedQuestionNum",
    )


def user_progress(outcomes: DataFrame) -> DataFrame:
    """Per user with an outcome: attempts, questions tried, solved, strictly solved, span, languages."""
    per_pair = outcomes.groupBy("userId", "questionId").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("isSuccess").alias("solved"),
        F.max(is_strict_success()).alias("strict"),
        F.min("createTime").alias("first"),
        F.max("createTime").alias("last"),
        F.array_sort(F.collect_set("language")).alias("languages"),
    )
    return per_pair.groupBy("userId").agg(
        F.sum("n").alias("attempts"),
        F.count("questionId").alias("attempted"),
        F.count_if("solved").alias("solved"),
        F.count_if("strict").alias("strictSolved"),
        F.min("first").alias("firstAttempt"),
        F.max("last").alias("lastAttempt"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("languages")))).alias("languages"),
    )


def question_solve_rates(outcomes: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question with an outcome: attempts, attempters, solvers, acceptance and difficulty tag."""
    per_pair = outcomes.groupBy("questionId", "userId").agg(F.count(F.lit(1)).alias("n"), F.count_if("isSuccess").alias("ok"))
    per_q = per_pair.groupBy("questionId").agg(
        F.sum("n").alias("attempts"),
        F.count("userId").alias("attempters"),
        F.count_if(F.col("ok") > 0).alias("solvers"),
        F.sum("ok").alias("accepted"),
    )
    tags = J.text_elements(J.parse("tags"))
    first_difficulty = F.get(F.filter(tags, lambda t: t.isin(*DIFFICULTY_TAGS)), 0)
    diff = questions.select(F.col("id").alias("questionId"), first_difficulty.alias("difficulty"))
    return per_q.join(diff, "questionId", "left").select(
        "questionId", "attempts", "attempters", "solvers",
        (F.col("accepted") / F.col("attempts")).alias("acceptance"), "difficulty",
    )

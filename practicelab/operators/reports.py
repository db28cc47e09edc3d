"""Dashboard aggregates over submissions and questions.

Every aggregate here is a hash aggregation with a map-side partial step, so a
popular question or a busy user is combined inside each task before the
shuffle. Approximate figures use Spark's HyperLogLog++ and Greenwald-Khanna
sketches, whose partial states merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from practicelab.functions import json as J
from practicelab.operators.tags import question_tags
from practicelab.schemas import ACCEPTED, GRADED


def tag_acceptance_stats(outcomes: DataFrame, questions: DataFrame) -> DataFrame:
    """Per tag: questions carrying it, attempts and accepted outcomes on them, attempters, solvers.

    A tag counts once per question however often it repeats. Outcomes are
    reduced to one row per (user, question) before meeting the tag relation.
    """
    qt = question_tags(questions).select("questionId", "tag").distinct()
    per_pair = outcomes.groupBy("userId", "questionId").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("isSuccess")).alias("ok")
    )
    per_user = per_pair.join(qt, "questionId").groupBy("tag", "userId").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"))
    activity = per_user.groupBy("tag").agg(
        F.sum("n").alias("attempts"),
        F.sum("ok").alias("accepted"),
        F.count("userId").alias("attempters"),
        F.count_if(F.col("ok") > 0).alias("solvers"),
    )
    carried = qt.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))
    return carried.join(activity, "tag", "left").select(
        "tag", "questions",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("attempts", "accepted", "attempters", "solvers")],
    )


def verdict_mix_by_language(submissions: DataFrame) -> DataFrame:
    """Share of each stored verdict per language among graded live submissions."""
    graded = submissions.filter((F.col("isDelete") == 0) & (F.col("status") == GRADED)).select(
        "language", J.verdict_message("judgeInfo").alias("message")
    ).filter(F.col("message").isNotNull())
    counts = graded.groupBy("language", "message").agg(F.count(F.lit(1)).alias("submissions"))
    # The window runs over the (language, verdict) groups only: a handful of rows per language.
    per_lang = F.sum("submissions").over(Window.partitionBy("language"))
    return counts.withColumn("share", F.col("submissions") / per_lang)


def runtime_quantiles(submissions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per question: accepted runs with an integer time, and approximate p50 and p95 of that time.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most 1/10000 of the count.
    """
    v = J.parse("judgeInfo")
    rows = submissions.filter(F.col("isDelete") == 0).select(
        "questionId", J.text_field(v, "message").alias("message"), J.integer_field(v, "time").alias("time")
    ).filter((F.col("message") == ACCEPTED) & F.col("time").isNotNull())
    q = F.percentile_approx("time", [0.5, 0.95], accuracy)
    return rows.groupBy("questionId").agg(F.count(F.lit(1)).alias("accepted"), q.alias("q")).select(
        "questionId", "accepted", F.col("q")[0].alias("p50Time"), F.col("q")[1].alias("p95Time")
    )


def approx_distinct_solvers(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per question, an approximate count of distinct users with an accepted live submission."""
    rows = submissions.filter(F.col("isDelete") == 0).select(
        "questionId", "userId", J.verdict_message("judgeInfo").alias("message")
    ).filter(F.col("message") == ACCEPTED)
    return rows.groupBy("questionId").agg(F.approx_count_distinct("userId", rsd).alias("solvers"))


def question_counters(questions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every question with ``submitNum`` = live submissions and ``acceptedNum`` = graded accepted ones."""
    msg = J.verdict_message("judgeInfo")
    counts = submissions.filter(F.col("isDelete") == 0).groupBy(F.col("questionId").alias("id")).agg(
        F.count(F.lit(1)).alias("submitNum"),
        F.count_if((F.col("status") == GRADED) & (msg == ACCEPTED)).alias("acceptedNum"),
    )
    return questions.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("submitNum", F.lit(0)).alias("submitNum"), F.coalesce("acceptedNum", F.lit(0)).alias("acceptedNum")
    )


def refresh_counters(questions: DataFrame, submissions: DataFrame) -> DataFrame:
    """The question snapshot with both counters recomputed; every other column unchanged."""
    c = question_counters(questions, submissions).select(
        "id", F.col("submitNum").alias("_s"), F.col("acceptedNum").alias("_a")
    )
    j = questions.join(c, "id", "left")
    return j.select(
        *[
            F.col("_s").cast("int").alias(n) if n == "submitNum"
            else F.col("_a").cast("int").alias(n) if n == "acceptedNum"
            else F.col(n)
            for n in questions.columns
        ]
    )


def execution_reply_summary(executions: DataFrame, submissions: DataFrame, intake: DataFrame) -> DataFrame:
    """Per replied submission id: rows seen, distinct replies, first and last reply, conflict, known id."""
    per_reply = executions.groupBy(*executions.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_reply.groupBy("submissionId").agg(
        F.sum("copies").alias("rowsSeen"),
        F.count(F.lit(1)).alias("distinctReplies"),
        F.min("replyTime").alias("firstReply"),
        F.max("replyTime").alias("lastReply"),
    )
    known = (
        submissions.select(F.col("id").alias("submissionId"))
        .unionByName(intake.select(F.col("id").alias("submissionId")))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return per_id.join(known, "submissionId", "left").select(
        "submissionId", "rowsSeen", "distinctReplies", "firstReply", "lastReply",
        (F.col("distinctReplies") > 1).alias("conflicting"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def stale_counters(questions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Questions whose stored counters differ from the recomputed ones, with both values.

    Sizes a counter refresh before it rewrites the catalogue.
    """
    fresh = question_counters(questions, submissions)
    stored = questions.select("id", F.col("submitNum").alias("storedSubmitNum"),
                              F.col("acceptedNum").alias("storedAcceptedNum"))
    return stored.join(fresh, "id").filter(
        ~F.col("storedSubmitNum").eqNullSafe(F.col("submitNum"))
        | ~F.col("storedAcceptedNum").eqNullSafe(F.col("acceptedNum"))
    ).select("id", "storedSubmitNum", "submitNum", "storedAcceptedNum", "acceptedNum")


def reply_latency_by_language(submissions: DataFrame, executions: DataFrame, deadline_seconds: int = 5) -> DataFrame:
    """Per language: live submissions with a reply, and the seconds from submission to first reply.

    ``replied, avgLatency, maxLatency, late`` where ``late`` counts first replies
    after the delayed-check deadline. Replies are reduced to one first time per
    submission before the join.
    """
    first = executions.groupBy("submissionId").agg(F.min("replyTime").alias("firstReply"))
    latency = F.unix_micros("firstReply") - F.unix_micros("createTime")
    j = submissions.filter(F.col("isDelete") == 0).select(
        F.col("id").alias("submissionId"), "language", "createTime"
    ).join(first, "submissionId").withColumn("latency", latency / 1e6)
    return j.groupBy("language").agg(
        F.count(F.lit(1)).alias("replied"),
        F.avg("latency").alias("avgLatency"),
        F.max("latency").alias("maxLatency"),
        F.count_if(F.col("latency") > deadline_seconds).alias("late"),
    )


def judge_backlog(submissions: DataFrame, executions: DataFrame) -> DataFrame:
    """Per hour of submission: live submissions still waiting or running, and those without any reply.

    ``hour, waiting, running, unreplied``: a queue-health view of what grading
    has not finished. Reply ids are deduplicated before the join.
    """
    replied = executions.select(F.col("submissionId").alias("id")).distinct().withColumn("replied", F.lit(True))
    # Hours are cut on epoch time, so the buckets are UTC hours whatever the session time zone.
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros("createTime") / hour_us).cast("long") * hour_us)
    open_rows = submissions.filter((F.col("isDelete") == 0) & F.col("status").isin(0, 1)).select(
        "id", "status", hour.alias("hour")
    )
    return open_rows.join(replied, "id", "left").groupBy("hour").agg(
        F.count_if(F.col("status") == 0).alias("waiting"),
        F.count_if(F.col("status") == 1).alias("running"),
        F.count_if(F.col("replied").isNull()).alias("unreplied"),
    )

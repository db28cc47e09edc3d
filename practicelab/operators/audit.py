"""Loading with decoded JSON, and data-quality reports over the platform tables.

JSON text is decoded once at load, into typed columns, and every value that
does not decode to the shape its jobs expect is listed so it can be
quarantined instead of silently turning into nulls downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practicelab.functions import json as J
from practicelab.functions.text import is_blank
from practicelab.schemas import LANGUAGES


def load_question_catalog(questions: DataFrame) -> DataFrame:
    """``id, tags, caseCount, timeLimit, memoryLimit, stackLimit, badJson`` per question row."""
    tags = J.text_array(J.parse("tags"))
    cases = J.case_list(J.parse("judgeCase"))
    cfg = J.parse("judgeConfig")
    cfg_ok = J.as_object(cfg).isNotNull()
    bad = F.array_compact(
        F.array(
            F.when(F.col("tags").isNotNull() & tags.isNull(), F.lit("tags")),
            F.when(F.col("judgeCase").isNotNull() & cases.isNull(), F.lit("judgeCase")),
            F.when(F.col("judgeConfig").isNotNull() & ~cfg_ok, F.lit("judgeConfig")),
        )
    )
    return questions.select(
        "id",
        tags.alias("tags"),
        F.when(cases.isNotNull(), F.size(cases)).alias("caseCount"),
        J.integer_field(cfg, "timeLimit").alias("timeLimit"),
        J.integer_field(cfg, "memoryLimit").alias("memoryLimit"),
        J.integer_field(cfg, "stackLimit").alias("stackLimit"),
        bad.alias("badJson"),
    )


def load_submissions(submissions: DataFrame) -> DataFrame:
    """``id, infoState, message, memory, time, languageValid`` per submission row.

    ``infoState``: missing (null), malformed (not a JSON object), empty (``{}``),
    verdict (object with a text message) or partial (any other object).
    """
    v = J.parse("judgeInfo")
    obj = J.as_object(v)
    msg = J.text_field(v, "message")
    state = (
        F.when(F.col("judgeInfo").isNull(), "missing")
        .when(obj.isNull(), "malformed")
        .when(F.size(obj) == 0, "empty")
        .when(msg.isNotNull(), "verdict")
        .otherwise("partial")
    )
    return submissions.select(
        "id", state.alias("infoState"), msg.alias("message"),
        J.integer_field(v, "memory").alias("memory"), J.integer_field(v, "time").alias("time"),
        F.coalesce(F.col("language").isin(*LANGUAGES), F.lit(False)).alias("languageValid"),
    )


def duplicate_live_accounts(users: DataFrame) -> DataFrame:
    """Accounts held by two or more live users, with the holders' ids ascending."""
    return (
        users.filter(F.col("isDelete") == 0)
        .groupBy("userAccount")
        .agg(F.count(F.lit(1)).alias("holders"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("holders") >= 2)
    )


def _check(rows: DataFrame, source: str, row_id: str, ref: str, targets: DataFrame) -> DataFrame:
    """Problems of one reference column against ``targets(tid, tdel)``."""
    refs = rows.select(F.col(row_id).cast("long").alias("rowId"), F.col(ref).cast("long").alias("target")).filter(
        F.col("target").isNotNull()
    )
    j = refs.join(targets, refs["target"] == targets["tid"], "left")
    problem = F.when(F.col("tid").isNull(), "missing").when(F.col("tdel") == 1, "deleted")
    return j.select(F.lit(source).alias("source"), "rowId", "target", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def referential_integrity_report(
    questions: DataFrame,
    submissions: DataFrame,
    comments: DataFrame,
    users: DataFrame,
    executions: DataFrame,
    intake: DataFrame,
) -> DataFrame:
    """``source, rowId, target, problem`` for every reference to a missing or soft-deleted row."""

    def ids(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").alias("tid"), F.col("isDelete").alias("tdel"))

    u, q, c = ids(users), ids(questions), ids(comments)
    live_q, live_s, live_c = (df.filter(F.col("isDelete") == 0) for df in (questions, submissions, comments))
    # A reply may refer to a stored submission or to one still in the intake queue.
    sub_targets = (
        submissions.select(F.col("id").alias("tid"), F.col("isDelete").alias("tdel"))
        .unionByName(intake.select(F.col("id").alias("tid"), F.lit(0).alias("tdel")))
        .groupBy("tid").agg(F.min("tdel").alias("tdel"))
    )
    checks = [
        _check(live_q, "question.userId", "id", "userId", u),
        _check(live_s, "question_submit.questionId", "id", "questionId", q),
        _check(live_s, "question_submit.userId", "id", "userId", u),
        _check(live_c, "question_comment.questionId", "id", "questionId", q),
        _check(live_c, "question_comment.userId", "id", "userId", u),
        _check(live_c, "question_comment.parentId", "id", "parentId", c),
        _check(executions, "judge_execution.submissionId", "submissionId", "submissionId", sub_targets).distinct(),
    ]
    return reduce(DataFrame.unionByName, checks)


_SHAPES = {
    "tags": J.is_text_array,
    "judgeCase": J.is_case_list,
    "judgeConfig": J.is_object,
    "judgeInfo": J.is_object,
    "recommendations": J.is_object_array,
}


def _malformed(df: DataFrame, table: str, key: str, *columns: str) -> DataFrame:
    """The malformed values of all JSON columns of a table, from one scan."""
    bad = [F.when(~is_blank(c) & ~F.coalesce(_SHAPES[c](c), F.lit(False)), F.lit(c)) for c in columns]
    return df.select(
        F.lit(table).alias("tableName"), F.explode(F.array_compact(F.array(*bad))).alias("columnName"), F.col(key).alias("rowId")
    ).distinct()


def malformed_json_report(
    questions: DataFrame,
    submissions: DataFrame,
    recommendations: DataFrame,
    edits: DataFrame,
    drafts: DataFrame,
) -> DataFrame:
    """``tableName, columnName, rowId`` of every non-blank JSON value that fails its expected shape."""
    written = ("tags", "judgeCase", "judgeConfig")
    parts = [
        _malformed(questions, "question", "id", *written),
        _malformed(submissions, "question_submit", "id", "judgeInfo"),
        _malformed(recommendations, "question_recommendations", "userId", "recommendations"),
        _malformed(edits, "question_edit", "seq", *written),
        _malformed(drafts, "question_draft", "draftId", *written),
    ]
    return reduce(DataFrame.unionByName, parts)

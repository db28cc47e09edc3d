"""A day's catalogue requests, judged in the order in which they were made.

New questions, edits and deletes depend on each other: an edit may address a question that
was added a minute before, and nothing can be done to one that is deleted. Whether a request
finds its question live only depends on two moments, when the question came to be and when
its first allowed delete was made. So both are found first, and then all requests are judged
at once instead of one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practicelab.operators.upkeep import QUESTION_EDIT_FIELDS, _latest_non_null, ingest_questions, question_rule
from practicelab.schemas import BAD_INPUT, NOT_ALLOWED, NOT_FOUND

#: At the same time, drafts come before edits and these before deletes.
DRAFT, EDIT, DELETE = 0, 1, 2


def moment(time: str, kind: int, key: str) -> Column:
    """A request's place in the order of all requests."""
    return F.struct(F.col(time).alias("time"), F.lit(kind).alias("kind"), F.col(key).alias("key"))


def judge_requests(
    questions: DataFrame, drafts: DataFrame, edits: DataFrame, deletes: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(decisions, new_rows)`` of drafts, edits and deletes (``requestId, actorId, questionId, requestTime``).

    ``decisions``: ``kind`` (draft, edit or delete), ``key`` (draftId, seq or requestId), ``questionId,
    actorId, at, code, reason``; accepted requests have no code. ``new_rows`` are the accepted drafts as
    questions. Refused are, first rule wins: broken rules and bad ids (40000), drafts whose id a question
    holds (40000), requests without a live question at their time (40400), and actors who are neither its
    author nor a live admin (40101). Identical edits count once; draft ids are unique.
    """
    drafts = drafts.withColumn("at", moment("requestTime", DRAFT, "draftId"))
    stored = questions.select(F.col("id").alias("questionId"), F.col("userId").alias("ownerId"), (F.col("isDelete") == 0).alias("live"))
    valid = drafts.withColumn("rule", question_rule(is_new=True)).join(stored.select(F.col("questionId").alias("draftId"), F.lit(True).alias("held")), "draftId", "left")
    reason = F.coalesce("rule", F.when(F.col("held"), F.lit("a question holds this id")))
    draft_decisions = valid.select(
        F.lit("draft").alias("kind"), F.col("draftId").alias("key"), F.col("draftId").alias("questionId"), "actorId", "at",
        F.when(reason.isNotNull(), F.lit(BAD_INPUT)).alias("code"), reason.alias("reason"),
    )
    accepted = drafts.join(draft_decisions.where("code is null").select(F.col("key").alias("draftId")), "draftId", "left_semi")
    _, new_rows = ingest_questions(accepted.drop("at"))
    born = accepted.select(F.col("draftId").alias("questionId"), F.col("actorId").alias("ownerId"), F.lit(True).alias("live"), F.col("at").alias("born"))
    known = stored.withColumn("born", F.lit(None).cast(born.schema["born"].dataType)).unionByName(born)
    admins = users.where("isDelete = 0 and userRole = 'admin'").select(F.col("id").alias("actorId"), F.lit(True).alias("isAdmin"))

    edits = edits.dropDuplicates().select(
        F.lit("edit").alias("kind"), F.col("seq").alias("key"), F.col("id").alias("questionId"), "actorId",
        moment("editTime", EDIT, "seq").alias("at"), question_rule(is_new=False).alias("broken"),
    )
    bad_id = F.when(F.coalesce(F.col("questionId") <= 0, F.lit(True)), F.lit("bad question id"))
    deletes = deletes.select(
        F.lit("delete").alias("kind"), F.col("requestId").alias("key"), "questionId", "actorId",
        moment("requestTime", DELETE, "requestId").alias("at"), bad_id.alias("broken"),
    )
    found = edits.unionByName(deletes).join(known, "questionId", "left").join(admins, "actorId", "left")
    exists = F.coalesce("live", F.lit(False)) & (F.col("born").isNull() | (F.col("born") < F.col("at")))
    allowed = F.coalesce(F.col("actorId") == F.col("ownerId"), F.lit(False)) | F.col("isAdmin").isNotNull()
    found = found.select("kind", "key", "questionId", "actorId", "at", "broken", exists.alias("exists"), allowed.alias("allowed"))
    ends = found.where("kind = 'delete' and broken is null and exists and allowed").groupBy("questionId").agg(F.min("at").alias("ended"))
    gone = ~F.col("exists") | F.coalesce(F.col("ended") < F.col("at"), F.lit(False))
    code = F.when(F.col("broken").isNotNull(), BAD_INPUT).when(gone, NOT_FOUND).when(~F.col("allowed"), NOT_ALLOWED)
    reason = (
        F.when(F.col("broken").isNotNull(), F.col("broken")).when(gone, F.lit("no live question"))
        .when(~F.col("allowed"), F.lit("actor is neither author nor admin"))
    )
    others = found.join(ends, "questionId", "left").select("kind", "key", "questionId", "actorId", "at", code.alias("code"), reason.alias("reason"))
    return draft_decisions.unionByName(others), new_rows


def updated_catalogue(questions: DataFrame, new_rows: DataFrame, edits: DataFrame, decisions: DataFrame) -> DataFrame:
    """All questions, old and new, after the accepted edits and deletes among ``decisions``.

    Of each field, the last accepted value that is not null stays; deletes don't count as updates.
    """
    accepted = decisions.where("code is null")
    applied = edits.dropDuplicates().join(accepted.where("kind = 'edit'").select(F.col("key").alias("seq"), "at"), "seq")
    merged = applied.groupBy("id").agg(*_latest_non_null(QUESTION_EDIT_FIELDS, "at"), F.max("at")["time"].alias("updateTime"))
    changes = merged.select("id", *[F.col(c).alias(f"{c}New") for c in merged.columns if c != "id"])
    deleted = accepted.where("kind = 'delete'").select(F.col("questionId").alias("id"), F.lit(1).alias("isDeleteNew"))
    table = questions.unionByName(new_rows).join(changes, "id", "left").join(deleted, "id", "left")
    new = {*merged.columns, "isDelete"} - {"id"}
    return table.select(*[F.coalesce(f"{c}New", c).alias(c) if c in new else F.col(c) for c in questions.columns])

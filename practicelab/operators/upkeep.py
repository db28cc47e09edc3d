"""Validated inserts, partial updates and soft deletes as whole-table operations.

Every operator splits a batch of requests into accepted rows and rejected rows
carrying the first broken rule, so nothing is lost: accepted plus rejected is
the batch. Updates produce a new snapshot; the caller writes it to a new
location. Replaying the same requests gives the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from practicelab.functions import json as J
from practicelab.functions.text import is_blank, utf16_length
from practicelab.operators.catalog import soft_delete
from practicelab.schemas import BAD_INPUT, NOT_ALLOWED, NOT_FOUND

TITLE_MAX = 80
TEXT_MAX = 8192
COMMENT_MAX = 100
ACCOUNT_MIN = 4

_LONG_RULES = (
    ("content", "content_long", TEXT_MAX),
    ("answer", "answer_long", TEXT_MAX),
    ("judgeCase", "cases_long", TEXT_MAX),
    ("judgeConfig", "config_long", TEXT_MAX),
)


def _bad_json() -> Column:
    def bad(col: str, ok: Column) -> Column:
        return F.col(col).isNotNull() & ~F.coalesce(ok, F.lit(False))

    return (
        bad("tags", J.is_text_array("tags"))
        | bad("judgeCase", J.is_case_list("judgeCase"))
        | bad("judgeConfig", J.is_object("judgeConfig"))
    )


def _too_long(col: str, limit: int) -> Column:
    return ~is_blank(col) & (utf16_length(col) > limit)


def question_rule(is_new: bool) -> Column:
    """Name of the first rule a question request breaks, or null.

    bad_json; then, for new questions, required (blank title, content or tags);
    then title_long (over 80 UTF-16 units); then content, answer, cases and
    config over 8192. Blank fields skip the length rules.
    """
    rule = F.when(_bad_json(), F.lit("bad_json"))
    if is_new:
        rule = rule.when(is_blank("title") | is_blank("content") | is_blank("tags"), F.lit("required"))
    rule = rule.when(_too_long("title", TITLE_MAX), F.lit("title_long"))
    for col, name, limit in _LONG_RULES:
        rule = rule.when(_too_long(col, limit), F.lit(name))
    return rule


def validate_question_edits(edits: DataFrame) -> DataFrame:
    """``seq, accepted, rule`` per distinct edit; identical repeated rows count once."""
    return edits.dropDuplicates().select(
        "seq", question_rule(is_new=False).alias("rule")
    ).select("seq", F.col("rule").isNull().alias("accepted"), "rule")


def ingest_questions(drafts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate new-question requests. Returns ``(decisions, new_rows)``.

    ``decisions``: ``draftId, accepted, rule, code``. ``new_rows`` are accepted
    drafts in the question schema: id from the draft, author from the actor,
    zeroed counters, created and updated at the request time.
    """
    checked = drafts.withColumn("rule", question_rule(is_new=True))
    decisions = checked.select(
        "draftId", F.col("rule").isNull().alias("accepted"), "rule",
        F.when(F.col("rule").isNotNull(), F.lit(BAD_INPUT)).alias("code"),
    )
    zero = F.lit(0)
    new_rows = checked.filter(F.col("rule").isNull()).select(
        F.col("draftId").alias("id"), "title", "content", "tags", "answer",
        zero.alias("submitNum"), zero.alias("acceptedNum"), "judgeCase", "judgeConfig",
        zero.alias("thumbNum"), zero.alias("favourNum"), F.col("actorId").alias("userId"),
        F.col("requestTime").alias("createTime"), F.col("requestTime").alias("updateTime"), zero.alias("isDelete"),
    )
    return decisions, new_rows


def register_users(signups: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate registrations in request order. Returns ``(decisions, new_users)``.

    Admin requests are always accepted. Others fail, in order: blank account or
    password, account shorter than 4 UTF-16 units, account held by a live user
    or by a request accepted earlier. Account comparison is exact. The
    sequential "accepted earlier" rule is a running count over each account's
    requests, so the batch is checked in one pass.
    """
    held = (
        users.filter(F.col("isDelete") == 0).select("userAccount").distinct().withColumn("held", F.lit(True))
    )
    passes = ~is_blank("userAccount") & ~is_blank("userPassword") & (utf16_length("userAccount") >= ACCOUNT_MIN)
    earlier = Window.partitionBy("userAccount").orderBy("requestTime", "id").rowsBetween(Window.unboundedPreceding, -1)
    claims = F.col("viaAdmin") | F.col("_passes")
    j = (
        signups.join(held, "userAccount", "left")
        .withColumn("_passes", passes)
        .withColumn("_earlier", F.coalesce(F.sum(claims.cast("int")).over(earlier), F.lit(0)))
    )
    rule = (
        F.when(F.col("viaAdmin"), F.lit(None).cast("string"))
        .when(is_blank("userAccount") | is_blank("userPassword"), F.lit("blank"))
        .when(utf16_length("userAccount") < ACCOUNT_MIN, F.lit("short"))
        .when(F.coalesce(F.col("held"), F.lit(False)) | (F.col("_earlier") > 0), F.lit("taken"))
    )
    checked = j.withColumn("rule", rule)
    decisions = checked.select(
        "id", F.col("rule").isNull().alias("accepted"), "rule",
        F.when(F.col("rule").isNotNull(), F.lit(BAD_INPUT)).alias("code"),
    )
    none = F.lit(None).cast("string")
    new_users = checked.filter(F.col("rule").isNull()).select(
        "id", "userAccount", "userPassword", none.alias("unionId"), none.alias("mpOpenId"), "userName",
        none.alias("userAvatar"), none.alias("userProfile"), F.lit("user").alias("userRole"),
        F.col("requestTime").alias("createTime"), F.col("requestTime").alias("updateTime"), F.lit(0).alias("isDelete"),
    )
    return decisions, new_users


def _latest_non_null(fields: list[str], order: str = "seq") -> list[Column]:
    """Per field, the value of the last row in ``order`` where it is non-null (a max over (order, value))."""
    return [
        F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(order), F.col(f).alias("v"))))["v"].alias(f)
        for f in fields
    ]


QUESTION_EDIT_FIELDS = ["title", "content", "tags", "answer", "judgeCase", "judgeConfig"]


def apply_question_edits(questions: DataFrame, edits: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge valid, authorised partial edits into a new question snapshot. Returns ``(snapshot, refused)``.

    Refused edits carry 40000 (a broken rule), 40400 (no live question) or
    40101 (actor neither author nor live admin), judged on the input snapshot.
    Per field the highest-seq applied edit with a non-null value wins; null
    keeps the old value.
    """
    distinct_edits = edits.dropDuplicates()
    owners = (
        questions.filter(F.col("isDelete") == 0).select(F.col("id"), F.col("userId").alias("ownerId"))
    )
    admins = (
        users.filter((F.col("isDelete") == 0) & (F.col("userRole") == "admin")).select(
            F.col("id").alias("actorId"), F.lit(True).alias("isAdmin")
        )
    )
    checked = (
        distinct_edits.withColumn("rule", question_rule(is_new=False))
        .join(owners, "id", "left")
        .join(admins, "actorId", "left")
        .withColumn(
            "code",
            F.when(F.col("rule").isNotNull(), F.lit(BAD_INPUT))
            .when(F.col("ownerId").isNull(), F.lit(NOT_FOUND))
            .when(~((F.col("actorId") == F.col("ownerId")) | F.coalesce("isAdmin", F.lit(False))), F.lit(NOT_ALLOWED)),
        )
    )
    applied = checked.filter(F.col("code").isNull())
    merged = applied.groupBy("id").agg(
        *_latest_non_null(QUESTION_EDIT_FIELDS),
        F.max_by("editTime", "seq").alias("editTime"),
    )
    new = {f: F.col("e." + f) for f in QUESTION_EDIT_FIELDS}
    snap = questions.alias("q").join(merged.alias("e"), F.col("q.id") == F.col("e.id"), "left").select(
        *[
            F.coalesce(new[c], F.col("q." + c)).alias(c) if c in new
            else F.coalesce(F.col("e.editTime"), F.col("q.updateTime")).alias(c) if c == "updateTime"
            else F.col("q." + c)
            for c in questions.columns
        ]
    )
    refused = checked.filter(F.col("code").isNotNull()).select("seq", "id", "actorId", "code", "rule")
    return snap, refused


USER_EDIT_FIELDS = ["userName", "userAvatar", "userProfile"]


def apply_user_edits(users: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge profile and role edits into a new user snapshot. Returns ``(snapshot, refused)``.

    An edit applies when its target is a live user (else 40400) and the actor
    is the target or a live admin (else 40101). Roles change only through an
    admin editing someone else.
    """
    distinct_edits = edits.dropDuplicates()
    live = users.filter(F.col("isDelete") == 0).select("id", F.lit(True).alias("targetLive"))
    admins = (
        users.filter((F.col("isDelete") == 0) & (F.col("userRole") == "admin")).select(
            F.col("id").alias("actorId"), F.lit(True).alias("isAdmin")
        )
    )
    checked = (
        distinct_edits.join(live, "id", "left").join(admins, "actorId", "left")
        .withColumn("isAdmin", F.coalesce("isAdmin", F.lit(False)))
        .withColumn(
            "code",
            F.when(F.col("targetLive").isNull(), F.lit(NOT_FOUND))
            .when(~((F.col("actorId") == F.col("id")) | F.col("isAdmin")), F.lit(NOT_ALLOWED)),
        )
    )
    applied = checked.filter(F.col("code").isNull()).withColumn(
        "userRole", F.when(F.col("isAdmin") & (F.col("actorId") != F.col("id")), F.col("userRole"))
    )
    merged = applied.groupBy("id").agg(
        *_latest_non_null(USER_EDIT_FIELDS + ["userRole"]),
        F.max_by("editTime", "seq").alias("editTime"),
    )
    fields = USER_EDIT_FIELDS + ["userRole"]
    snap = users.alias("u").join(merged.alias("e"), F.col("u.id") == F.col("e.id"), "left").select(
        *[
            F.coalesce(F.col("e." + c), F.col("u." + c)).alias(c) if c in fields
            else F.coalesce(F.col("e.editTime"), F.col("u.updateTime")).alias(c) if c == "updateTime"
            else F.col("u." + c)
            for c in users.columns
        ]
    )
    refused = checked.filter(F.col("code").isNotNull()).select("seq", "id", "actorId", "code")
    return snap, refused


def delete_rows(table: DataFrame, requests: DataFrame, users: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Soft-delete the rows of ``table`` that requests name by ``id``. Returns ``(snapshot, refused)``.

    With ``users``, a request's ``actorId`` must be a live admin among them (else 40101), as they
    were before the batch. Ids must be positive (else 40000). Unknown and already deleted rows and
    repeated requests change nothing; nothing cascades.
    """
    code = F.when(F.coalesce(F.col("id") <= 0, F.lit(True)), F.lit(BAD_INPUT))
    if users is not None:
        admins = users.filter((F.col("isDelete") == 0) & (F.col("userRole") == "admin")).select(F.col("id").alias("actorId"), F.lit(True).alias("isAdmin"))
        requests = requests.join(admins, "actorId", "left")
        code = F.when(F.col("isAdmin").isNull(), F.lit(NOT_ALLOWED)).otherwise(code)
    requests = requests.withColumn("code", code).drop("isAdmin")
    return soft_delete(table, requests.filter(F.col("code").isNull())), requests.filter(F.col("code").isNotNull())


def add_comments(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept comments whose content is non-null and at most 100 UTF-16 units. Returns ``(decisions, rows)``.

    ``requests`` carry ``id, content, questionId, parentId, userId`` (the actor)
    and ``createTime``. Accepted rows are stamped with the actor's current name
    and avatar; ``targetId`` stays null.
    """
    actors = (
        users.filter(F.col("isDelete") == 0).select(
            F.col("id").alias("userId"), F.col("userName").alias("actorName"), F.col("userAvatar").alias("actorAvatar")
        )
    )
    bad = F.col("content").isNull() | (utf16_length("content") > COMMENT_MAX)
    checked = requests.join(actors, "userId", "left").withColumn("_bad", bad)
    decisions = checked.select(
        "id", (~F.col("_bad")).alias("accepted"),
        F.when(F.col("_bad"), F.lit(BAD_INPUT)).alias("code"), F.col("actorName").alias("userName"),
    )
    rows = checked.filter(~F.col("_bad")).select(
        "id", "content", "questionId", "userId", F.col("actorAvatar").alias("userAvatar"),
        F.col("actorName").alias("userName"), "parentId", F.lit(None).cast("long").alias("targetId"),
        "createTime", F.lit(0).alias("isDelete"),
    )
    return decisions, rows

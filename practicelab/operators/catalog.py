"""Public views, searches, pages and access checks over the catalogue and users.

Searches are plain filters, so Catalyst pushes the equality criteria into the
scan. A page is a top-``page * size`` sort (``TakeOrderedAndProject``: every
task keeps only its best rows) followed by numbering of just those rows; the
total is a scalar subquery, so no result is ever sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from practicelab.functions import json as J
from practicelab.functions.text import contains_ci
from practicelab.operators.numbering import dense_number
from practicelab.schemas import BAD_INPUT, NOT_ALLOWED, NOT_FOUND
from practicelab.sources.publish import checkpoint_root

#: Largest page a public list may request.
MAX_PUBLIC_PAGE = 20

_BAD_SORT = ("=", "(", ")", " ")


def _given(v: object) -> bool:
    return v is not None and not (isinstance(v, str) and v.strip() == "")


@dataclass(frozen=True)
class PageRequest:
    """One page of a sorted result: 1-based ``page`` of ``size`` rows."""

    sort_field: str | None = None
    descending: bool = False
    page: int = 1
    size: int = 10
    max_size: int | None = None

    def check(self) -> None:
        if self.page < 1 or self.size < 1:
            raise ValueError("page and size must be positive")
        if self.max_size is not None and self.size > self.max_size:
            raise ValueError(f"page size {self.size} exceeds {self.max_size}")


def sort_and_page(df: DataFrame, req: PageRequest, key: str = "id") -> DataFrame:
    """Rows of page ``req.page`` plus ``position`` (1-based, over the whole result) and ``total``.

    The sort field is ignored when it is blank, not a column, or contains
    ``=``, ``(``, ``)`` or a space; ties and the ignored case order by ``key``.
    """
    req.check()
    order: list[Column] = []
    f = req.sort_field
    if _given(f) and f in df.columns and not any(ch in f for ch in _BAD_SORT):
        c = F.col(f)
        order.append(c.desc_nulls_last() if req.descending else c.asc_nulls_first())
    order.append(F.col(key).asc())
    total = df.select(F.count(F.lit(1))).scalar()
    head = df.orderBy(*order).limit(req.page * req.size)
    # Numbering covers only the page * size rows kept by the top-k sort.
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col("position") > (req.page - 1) * req.size).withColumn("total", total)


def decoded_tags(tags: Column | str) -> Column:
    """Tags as ARRAY<STRING> when the text is a JSON array (elements rendered as text), else null."""
    return F.transform(J.as_array(J.parse(tags)), lambda x: F.when(J.kind(x) != "VOID", x.cast("string")))


@dataclass(frozen=True)
class QuestionQuery:
    """Criteria of a question search; null or blank criteria are skipped."""

    id: int | None = None
    user_id: int | None = None
    title: str | None = None
    content: str | None = None
    answer: str | None = None
    tags: list[str] = field(default_factory=list)


def search_questions(questions: DataFrame, q: QuestionQuery) -> DataFrame:
    """Live questions matching every given criterion.

    Ids compare by equality; title, content and answer by literal lower-cased
    substring; every given tag must be an element of the tags array,
    lower-cased on both sides. Questions whose tags are not an array fail any
    tag criterion.
    """
    cond = F.col("isDelete") == 0
    if q.id is not None:
        cond &= F.col("id") == F.lit(q.id)
    if q.user_id is not None:
        cond &= F.col("userId") == F.lit(q.user_id)
    for col, val in (("title", q.title), ("content", q.content), ("answer", q.answer)):
        if _given(val):
            cond &= F.coalesce(contains_ci(col, val), F.lit(False))
    wanted = [t for t in q.tags if _given(t)]
    if wanted:
        lowered = F.transform(decoded_tags("tags"), lambda x: F.lower(x))
        for t in wanted:
            cond &= F.coalesce(F.array_contains(lowered, F.lit(t.lower())), F.lit(False))
    return questions.filter(cond)


def live_names(users: DataFrame) -> DataFrame:
    """``userId, userName`` of live users: the author lookup side of joins."""
    return users.filter(F.col("isDelete") == 0).select(F.col("id").alias("userId"), "userName")


def question_page(questions: DataFrame, users: DataFrame, q: QuestionQuery, req: PageRequest) -> DataFrame:
    """A page of matching questions with decoded tags, author name, position and total."""
    checkpoint_root(questions.sparkSession)
    page = sort_and_page(search_questions(questions, q), req).select("id", "title", "tags", "userId", "createTime", "position", "total").checkpoint()
    # A page has a bounded number of authors, so the user table is cut down to them where it is read.
    authors = live_names(users).join(F.broadcast(page.select("userId")), "userId", "left_semi").withColumnRenamed("userName", "authorName")
    return page.join(authors, "userId", "left").select(
        "id", "title", decoded_tags("tags").alias("tags"), "userId", "authorName", "createTime",
        F.col("position").cast("int").alias("position"), F.col("total").cast("long").alias("total"),
    )


def search_submissions(
    submissions: DataFrame, language: str | None = None, user_id: int | None = None, status: int | None = None
) -> DataFrame:
    """Live submissions matching the given equalities; language compares exactly."""
    cond = F.col("isDelete") == 0
    if language is not None:
        cond &= F.col("language") == F.lit(language)
    if user_id is not None:
        cond &= F.col("userId") == F.lit(user_id)
    if status is not None:
        cond &= F.col("status") == F.lit(status)
    return submissions.filter(cond)


def submission_view(submissions: DataFrame) -> DataFrame:
    """Public submission fields with judgeInfo decoded; the submitter's id is left out.

    The submitted code is part of the platform's public view.
    """
    v = J.parse("judgeInfo")
    return submissions.select(
        "id", "language", "code", "status", "questionId", "createTime",
        J.text_field(v, "message").alias("message"),
        J.integer_field(v, "memory").alias("memory"),
        J.integer_field(v, "time").alias("time"),
    )


def submission_page(submissions: DataFrame, req: PageRequest, **criteria: object) -> DataFrame:
    """A page of matching submissions with judgeInfo decoded, position and total; no submitter id."""
    page = sort_and_page(search_submissions(submissions, **criteria), req)
    v = J.parse("judgeInfo")
    return page.select(
        "id", "language", "status", "questionId", "createTime",
        J.text_field(v, "message").alias("message"),
        J.integer_field(v, "memory").alias("memory"),
        J.integer_field(v, "time").alias("time"),
        F.col("position").cast("int").alias("position"), F.col("total").cast("long").alias("total"),
    )


@dataclass(frozen=True)
class UserQuery:
    id: int | None = None
    union_id: str | None = None
    mp_open_id: str | None = None
    user_role: str | None = None
    user_name: str | None = None
    user_profile: str | None = None


def search_users(users: DataFrame, q: UserQuery) -> DataFrame:
    """Live users: equality on id, unionId, mpOpenId and role; lower-cased substring on name and profile."""
    cond = F.col("isDelete") == 0
    for col, val in (("id", q.id), ("unionId", q.union_id), ("mpOpenId", q.mp_open_id), ("userRole", q.user_role)):
        if _given(val):
            cond &= F.col(col) == F.lit(val)
    for col, val in (("userName", q.user_name), ("userProfile", q.user_profile)):
        if _given(val):
            cond &= F.coalesce(contains_ci(col, val), F.lit(False))
    return users.filter(cond)


PUBLIC_USER_FIELDS = ("id", "userName", "userAvatar", "userProfile", "userRole", "createTime")


def user_view(users: DataFrame, own: bool = False) -> DataFrame:
    """Allow-listed user fields; ``own`` adds the account and update time. Never passwords or external ids."""
    cols = list(PUBLIC_USER_FIELDS) + (["userAccount", "updateTime"] if own else [])
    return users.select(*cols)


def user_page(users: DataFrame, q: UserQuery, req: PageRequest) -> DataFrame:
    page = sort_and_page(search_users(users, q), req)
    return page.select(
        *PUBLIC_USER_FIELDS,
        F.col("position").cast("int").alias("position"), F.col("total").cast("long").alias("total"),
    )


def attempt_history(submissions: DataFrame, page_size: int = 10) -> DataFrame:
    """Per (user, question) the first page of live attempts, newest first, with the pair's total.

    The per-pair limit runs as a partial window-group limit before the
    shuffle, so a pair with millions of attempts ships only ``page_size`` rows
    per task; the totals are a separate map-side-combined count.
    """
    live = submissions.filter(F.col("isDelete") == 0)
    w = Window.partitionBy("userId", "questionId").orderBy(F.col("createTime").desc(), F.col("id").desc())
    first = live.select(
        "id", "userId", "questionId", "language", "status", "createTime", "judgeInfo",
        F.row_number().over(w).alias("position"),
    ).filter(F.col("position") <= page_size)
    totals = live.groupBy("userId", "questionId").agg(F.count(F.lit(1)).alias("total"))
    v = J.parse("judgeInfo")
    return first.join(totals, ["userId", "questionId"]).select(
        "id", "userId", "questionId", "language", "status", "createTime",
        J.integer_field(v, "memory").alias("useMemory"), J.integer_field(v, "time").alias("useTime"),
        F.col("position").cast("int").alias("position"), "total",
    )


def attempt_pages(submissions: DataFrame, size: int = 10) -> DataFrame:
    """Every live attempt with its ``page`` and ``position`` in the history of its user and question, newest first.

    ``total`` counts the pair's attempts. Rows are numbered in one order over all pairs, by
    sorted ranges, so a pair with very many attempts never has to fit one task.
    """
    v = J.parse("judgeInfo")
    live = submissions.filter(F.col("isDelete") == 0).select(
        "id", "userId", "questionId", "language", "status", "createTime",
        J.integer_field(v, "memory").alias("useMemory"), J.integer_field(v, "time").alias("useTime"),
    )
    at = dense_number(live, ["userId", "questionId", F.col("createTime").desc(), F.col("id").desc()], "at")
    pairs = at.groupBy("userId", "questionId").agg(F.min("at").alias("first"), F.count("*").alias("total"))
    place = F.col("at") - F.col("first")
    return at.join(pairs, ["userId", "questionId"]).select(
        "id", "userId", "questionId", "language", "status", "createTime", "useMemory", "useTime",
        (F.floor(place / size) + 1).alias("page"), (place % size + 1).cast("int").alias("position"), "total",
    )


def _reject(code: int, reason: str) -> Column:
    return F.struct(F.lit(code).alias("code"), F.lit(reason).alias("reason"))


def question_reads(actions: DataFrame, questions: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer 'get' requests with the public question view and author. Returns ``(rows, rejected)``.

    The public view carries the model answer.
    """
    reqs = actions.filter(F.col("action") == "get")
    cfg = J.parse("judgeConfig")
    live_q = (
        questions.filter(F.col("isDelete") == 0).select(
            F.col("id").alias("questionId"), "title", "answer",
            J.text_array(J.parse("tags")).alias("tags"),
            J.integer_field(cfg, "timeLimit").alias("timeLimit"),
            J.integer_field(cfg, "memoryLimit").alias("memoryLimit"),
            F.col("userId").alias("authorId"), F.lit(True).alias("found"),
        )
    )
    joined = reqs.join(live_q, "questionId", "left").withColumn(
        "rej",
        F.when(F.col("questionId").isNull() | (F.col("questionId") <= 0), _reject(BAD_INPUT, "bad question id"))
        .when(F.col("found").isNull(), _reject(NOT_FOUND, "no live question")),
    )
    authors = live_names(users).select(F.col("userId").alias("authorId"), F.col("userName").alias("authorName"))
    rows = joined.filter(F.col("rej").isNull()).join(authors, "authorId", "left").select(
        "requestId", "questionId", "title", "answer", "tags", "timeLimit", "memoryLimit", "authorName"
    )
    rejected = joined.filter(F.col("rej").isNotNull()).select(
        "requestId", F.col("rej.code").alias("code"), F.col("rej.reason").alias("reason")
    )
    return rows, rejected


def owned_or_admin(actions: DataFrame, questions: DataFrame, users: DataFrame) -> DataFrame:
    """Edit and delete requests with ``accepted`` and the first failing rule's ``code`` and ``reason``.

    The question must be live and the actor its author or a live admin.
    """
    reqs = actions.filter(F.col("action").isin("edit", "delete"))
    live_q = (
        questions.filter(F.col("isDelete") == 0).select(F.col("id").alias("questionId"), F.col("userId").alias("ownerId"))
    )
    admins = (
        users.filter((F.col("isDelete") == 0) & (F.col("userRole") == "admin")).select(
            F.col("id").alias("actorId"), F.lit(True).alias("isAdmin")
        )
    )
    j = reqs.join(live_q, "questionId", "left").join(admins, "actorId", "left")
    rej = (
        F.when(F.col("questionId").isNull() | (F.col("questionId") <= 0), _reject(BAD_INPUT, "bad question id"))
        .when(F.col("ownerId").isNull(), _reject(NOT_FOUND, "no live question"))
        .when(~((F.col("actorId") == F.col("ownerId")) | F.coalesce(F.col("isAdmin"), F.lit(False))),
              _reject(NOT_ALLOWED, "actor is neither author nor admin"))
    )
    return j.withColumn("rej", rej).select(
        "requestId", "actorId", "questionId", "action", "requestTime",
        F.col("rej").isNull().alias("accepted"),
        F.col("rej.code").alias("code"), F.col("rej.reason").alias("reason"),
    )


def soft_delete(table: DataFrame, ids: DataFrame) -> DataFrame:
    """New snapshot with ``isDelete = 1`` on the rows named in ``ids`` (column ``id``); nothing cascades."""
    marks = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    j = table.join(marks, "id", "left")
    return j.select(
        *[
            F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("isDelete")).alias("isDelete") if c == "isDelete" else F.col(c)
            for c in table.columns
        ]
    )



def question_view(questions: DataFrame) -> DataFrame:
    """The public question view: cases and the delete flag dropped, tags and limits decoded.

    The model answer stays in the view, as the platform exposes it.
    """
    cfg = J.parse("judgeConfig")
    return questions.select(
        "id", "title", "content", J.text_array(J.parse("tags")).alias("tags"), "answer",
        "submitNum", "acceptedNum",
        F.struct(
            J.integer_field(cfg, "timeLimit").alias("timeLimit"),
            J.integer_field(cfg, "memoryLimit").alias("memoryLimit"),
            J.integer_field(cfg, "stackLimit").alias("stackLimit"),
        ).alias("judgeConfig"),
        "thumbNum", "favourNum", "userId", "createTime", "updateTime",
    )


def lookup_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Live rows of ``table`` whose ``id`` appears in ``ids`` (a semi join; repeats in ``ids`` add nothing)."""
    return table.filter(F.col("isDelete") == 0).join(ids.select("id"), "id", "left_semi")


def attach_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`question_view` plus ``userVO``, the author's public fields, null when missing or deleted."""
    author = users.filter(F.col("isDelete") == 0).select(
        F.col("id").alias("userId"),
        F.struct(*[F.col(c) for c in PUBLIC_USER_FIELDS]).alias("userVO"),
    )
    return question_view(questions).join(author, "userId", "left")

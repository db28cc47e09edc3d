"""Declared schemas of the practice-platform tables.

Every table is read with one of these schemas instead of an inferred one, so a
new export with a drifted type fails loudly at the scan rather than deep inside
a join. Column names follow the platform database, so an export loads unchanged.
Ids are 64-bit and stay ``LongType`` end to end.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _TS, _B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def columns(names_and_types: str) -> T.StructType:
    """A schema from text such as ``id long, name string``, without a session."""
    schema = T.StructType()
    for column in names_and_types.split(", "):
        schema.add(*column.split(" "))
    return schema


USER = _schema(
    ("id", _L), ("userAccount", _S), ("userPassword", _S), ("unionId", _S), ("mpOpenId", _S),
    ("userName", _S), ("userAvatar", _S), ("userProfile", _S), ("userRole", _S),
    ("createTime", _TS), ("updateTime", _TS), ("isDelete", _I),
)

QUESTION = _schema(
    ("id", _L), ("title", _S), ("content", _S), ("tags", _S), ("answer", _S),
    ("submitNum", _I), ("acceptedNum", _I), ("judgeCase", _S), ("judgeConfig", _S),
    ("thumbNum", _I), ("favourNum", _I), ("userId", _L),
    ("createTime", _TS), ("updateTime", _TS), ("isDelete", _I),
)

SUBMISSION = _schema(
    ("id", _L), ("language", _S), ("code", _S), ("judgeInfo", _S), ("status", _I),
    ("questionId", _L), ("userId", _L), ("createTime", _TS), ("updateTime", _TS), ("isDelete", _I),
)

EXECUTION = _schema(
    ("submissionId", _L), ("outputList", T.ArrayType(_S, True)), ("message", _S), ("state", _I),
    ("memory", _L), ("time", _L), ("replyTime", _TS),
)

#: Replies as they arrive, for reading as a stream.
REPLY_FEED = T.StructType([*EXECUTION.fields, T.StructField("arrivalTime", _TS)])

COMMENT = _schema(
    ("id", _L), ("content", _S), ("questionId", _L), ("userId", _L), ("userAvatar", _S),
    ("userName", _S), ("parentId", _L), ("targetId", _L), ("createTime", _TS), ("isDelete", _I),
)

INTAKE = _schema(
    ("id", _L), ("userId", _L), ("questionId", _L), ("language", _S), ("code", _S),
    ("createTime", _TS), ("deliveryTime", _TS),
)

QUESTION_DRAFT = _schema(
    ("draftId", _L), ("actorId", _L), ("title", _S), ("content", _S), ("tags", _S), ("answer", _S),
    ("judgeCase", _S), ("judgeConfig", _S), ("requestTime", _TS),
)

QUESTION_EDIT = _schema(
    ("seq", _L), ("id", _L), ("actorId", _L), ("title", _S), ("content", _S), ("tags", _S),
    ("answer", _S), ("judgeCase", _S), ("judgeConfig", _S), ("editTime", _TS),
)

USER_EDIT = _schema(
    ("seq", _L), ("id", _L), ("actorId", _L), ("userName", _S), ("userAvatar", _S),
    ("userProfile", _S), ("userRole", _S), ("editTime", _TS),
)

USER_SIGNUP = _schema(
    ("id", _L), ("userAccount", _S), ("userPassword", _S), ("userName", _S), ("viaAdmin", _B),
    ("requestTime", _TS),
)

RECOMMENDATIONS = _schema(("userId", _L), ("recommendations", _S))

TAG_RECOMMENDATIONS = _schema(("userId", _L), ("recommendedQuestions", _S))

QUESTION_ACTION = _schema(
    ("requestId", _L), ("actorId", _L), ("questionId", _L), ("action", _S), ("requestTime", _TS),
)

#: Table name -> declared schema. The names are the file names of a Parquet export.
TABLES: dict[str, T.StructType] = {
    "oj_user": USER,
    "question": QUESTION,
    "question_submit": SUBMISSION,
    "judge_execution": EXECUTION,
    "reply_feed": REPLY_FEED,
    "question_comment": COMMENT,
    "submit_intake": INTAKE,
    "question_draft": QUESTION_DRAFT,
    "question_edit": QUESTION_EDIT,
    "user_edit": USER_EDIT,
    "user_signup": USER_SIGNUP,
    "question_recommendations": RECOMMENDATIONS,
    "tag_recommendations": TAG_RECOMMENDATIONS,
    "question_action": QUESTION_ACTION,
}

#: Reject rows carry one of these codes.
BAD_INPUT, NOT_ALLOWED, NOT_FOUND, SYSTEM_ERROR, OPERATION_ERROR, SANDBOX_ERROR = (
    40000, 40101, 40400, 50000, 50001, 50010,
)

# Verdict texts stored in judgeInfo.message: accepted, wrong answer,
# memory limit exceeded, time limit exceeded.
ACCEPTED, WRONG_ANSWER, MEMORY_LIMIT, TIME_LIMIT = "成功", "答案错误", "内存溢出", "超时"

# Difficulty tags, easy / medium / hard.
DIFFICULTY_TAGS = ("简单", "中等", "困难")

# Submission languages the platform accepts; compared exactly.
LANGUAGES = ("java", "cpp", "go")

# Submission status codes.
WAITING, RUNNING, GRADED, FAILED = 0, 1, 2, 3

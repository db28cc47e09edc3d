"""Stored lists: read-back with positions and rejects, random fallback, audit, packing."""

import datetime as dt
from practicelab.schemas import QUESTION, USER

T0 = dt.datetime(2024, 4, 1)


def _q(qid, deleted=0):
    return (qid, "t", "c", "[]", None, 0, 0, None, None, 0, 0, 1, T0, T0, deleted)


def _u(uid, deleted=0):
    return (uid, f"acct{uid}", "h", None, None, None, None, None, "user", T0, T0, deleted)


def test_question_view_and_author(spark):
    from practicelab.operators.catalog import attach_author, lookup_by_ids

    questions = spark.createDataFrame([_q(1), _q(2), _q(3, deleted=1)], QUESTION)
    users = spark.createDataFrame([_u(1)], USER)
    ids = spark.createDataFrame([(1,), (1,), (3,)], "id long")
    assert [r.id for r in lookup_by_ids(questions, ids).collect()] == [1]
    view = attach_author(questions, users)
    assert "judgeCase" not in view.columns and "isDelete" not in view.columns
    assert {r.id: r.userVO.id for r in view.collect()} == {1: 1, 2: 1, 3: 1}
    orphan = attach_author(questions, spark.createDataFrame([_u(1, deleted=1)], USER))
    assert all(r.userVO is None for r in orphan.collect())

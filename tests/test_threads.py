"""Comment forests: orphans become roots, cycles drop out, deep chains resolve."""

import datetime as dt

from practicelab.operators.threads import comment_thread_stats, comment_threads
from practicelab.schemas import COMMENT

T0 = dt.datetime(2024, 5, 1)


def _c(cid, parent, question=1, deleted=0, minute=0):
    return (cid, "text", question, 9, None, None, parent, None, T0 + dt.timedelta(minutes=minute), deleted)


def test_forest(spark):
    # Made-up comments: a thread, an orphan, a cross-question parent, a cycle and a deleted parent.
    rows = [
        _c(1, None), _c(2, 1, minute=2), _c(3, 1, minute=1), _c(4, 2),
        _c(5, 99),                    # parent never existed: orphan root
        _c(6, 1, question=2),         # parent on another question: orphan root
        _c(7, 8), _c(8, 7), _c(9, 7), # cycle and a reply below it: omitted
        _c(10, 11), _c(11, None, deleted=1),  # deleted parent: orphan root
    ]
    df = spark.createDataFrame(rows, COMMENT)
    got = {r.id: (r.rootId, r.depth, list(r.path), r.isOrphan, list(r.childIds)) for r in comment_threads(df).collect()}
    assert got[1] == (1, 0, [1], False, [3, 2])
    assert got[4] == (1, 2, [1, 2, 4], False, [])
    assert got[5][3] and got[6][3] and got[10][3]
    assert not {7, 8, 9, 11} & set(got)
    stats = {r.questionId: tuple(r)[1:] for r in comment_thread_stats(df).collect()}
    assert stats[1] == (9, 3, 2, 2, 3)


def test_deep_chain(spark):
    # Made-up chain of 70 replies, deeper than one doubling round can cover.
    rows = [_c(1, None)] + [_c(i, i - 1, minute=i) for i in range(2, 71)]
    got = {r.id: (r.depth, list(r.path)) for r in comment_threads(spark.createDataFrame(rows, COMMENT)).collect()}
    assert got[70] == (69, list(range(1, 71)))
    assert len(got) == 70

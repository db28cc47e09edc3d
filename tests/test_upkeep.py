"""Validated inserts, registrations and edits on hand-made requests."""

import datetime as dt

from practicelab.operators import upkeep as U
from practicelab.schemas import QUESTION, QUESTION_DRAFT, QUESTION_EDIT, USER, USER_EDIT, USER_SIGNUP

T0 = dt.datetime(2024, 2, 1)


def _user(uid, account, role="user", deleted=0):
    return (uid, account, "hash", None, None, f"n{uid}", None, None, role, T0, T0, deleted)


def test_register_users_in_request_order(spark):
    # Made-up accounts and opaque password hashes.
    users = spark.createDataFrame([_user(1, "alice"), _user(2, "bobby", deleted=1)], USER)
    reqs = [
        (10, "alice", "h", None, False, T0),                          # held by a live user
        (11, "bobby", "h", None, False, T0),                            # deleted holder: free
        (12, "bobby", "h", None, False, T0 + dt.timedelta(seconds=1)),  # claimed just before
        (13, "ab", "h", None, False, T0),                             # too short
        (14, "\t　", "h", None, False, T0),                       # blank
        (15, "x", "h", None, True, T0),                               # admin path skips checks
        (16, "carol", " ", None, False, T0),                          # blank password
    ]
    decisions, new_users = U.register_users(spark.createDataFrame(reqs, USER_SIGNUP), users)
    got = {r.id: r.rule for r in decisions.collect()}
    assert got == {10: "taken", 11: None, 12: "taken", 13: "short", 14: "blank", 15: None, 16: "blank"}
    assert sorted(r.id for r in new_users.collect()) == [11, 15]


def test_ingest_rules_in_order(spark):
    long_title = "😀" * 41  # 82 UTF-16 units
    drafts = [
        (1, 5, "title", "content", '["简单"]', None, None, None, T0),
        (2, 5, "title", "content", "not json", None, None, None, T0),
        (3, 5, " ", "content", "[]", None, None, None, T0),
        (4, 5, long_title, "content", "[]", None, None, None, T0),
        (5, 5, "title", "content", "[]", "a" * 8193, None, None, T0),
        (6, 5, "title", "content", None, None, None, None, T0),
    ]
    decisions, rows = U.ingest_questions(spark.createDataFrame(drafts, QUESTION_DRAFT))
    got = {r.draftId: (r.accepted, r.rule, r.code) for r in decisions.collect()}
    assert got == {
        1: (True, None, None), 2: (False, "bad_json", 40000), 3: (False, "required", 40000),
        4: (False, "title_long", 40000), 5: (False, "answer_long", 40000), 6: (False, "required", 40000),
    }
    assert [(r.id, r.userId, r.thumbNum) for r in rows.collect()] == [(1, 5, 0)]


def test_question_edits_latest_non_null_wins_and_replay_is_stable(spark):
    qs = spark.createDataFrame([(1, "old", "c", "[]", None, 0, 0, None, None, 0, 0, 7, T0, T0, 0)], QUESTION)
    users = spark.createDataFrame([_user(7, "owner"), _user(8, "admin", role="admin"), _user(9, "other")], USER)
    edits = [
        (1, 1, 7, "first", None, None, None, None, None, T0),
        (2, 1, 9, "stranger", None, None, None, None, None, T0),   # not allowed
        (3, 1, 8, None, "by admin", None, None, None, None, T0 + dt.timedelta(hours=1)),
        (3, 1, 8, None, "by admin", None, None, None, None, T0 + dt.timedelta(hours=1)),
        (4, 2, 7, "x", None, None, None, None, None, T0),           # unknown question
    ]
    e = spark.createDataFrame(edits, QUESTION_EDIT)
    snap, refused = U.apply_question_edits(qs, e, users)
    row = snap.collect()[0]
    assert (row.title, row.content, row.updateTime) == ("first", "by admin", T0 + dt.timedelta(hours=1))
    assert {(r.seq, r.code) for r in refused.collect()} == {(2, 40101), (4, 40400)}
    again, _ = U.apply_question_edits(snap, e, users)
    assert again.collect() == snap.collect()


def test_user_roles_change_only_by_another_admin(spark):
    users = spark.createDataFrame([_user(1, "a"), _user(2, "b", role="admin")], USER)
    edits = [
        (1, 1, 1, "me", None, None, "admin", T0),   # self edit: name applies, role ignored
        (2, 2, 2, None, None, None, "user", T0),    # admin on self: role ignored
        (3, 1, 2, None, None, None, "ban", T0),     # admin on another user: role applies
    ]
    snap, refused = U.apply_user_edits(users, spark.createDataFrame(edits, USER_EDIT))
    got = {r.id: (r.userName, r.userRole) for r in snap.collect()}
    assert got == {1: ("me", "ban"), 2: ("n2", "admin")}
    assert refused.count() == 0

"""Catalogue requests take effect in their order, and edited questions bring their submissions in line."""

import os
from datetime import datetime, timedelta, timezone

from practicelab.plans import judge, upkeep
from practicelab.schemas import TABLES
from practicelab.sources.publish import new_run_dir
from practicelab.sources.tables import read_table

from .support import rows

START = datetime(2024, 5, 1, tzinfo=timezone.utc)


def table(spark, name, *given):
    """Made-up rows of a table; columns that are not given are null."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in given], schema)


def minute(n):
    return START + timedelta(minutes=n)


def test_requests_are_judged_on_the_catalogue_of_their_time(spark):
    def edit(seq, id, at, actor=1, **fields):
        return {"seq": seq, "id": id, "actorId": actor, "editTime": minute(at), **fields}

    def delete(id, question, at, actor=1):
        return {"requestId": id, "questionId": question, "actorId": actor, "action": "delete", "requestTime": minute(at)}

    def draft(id, at, **fields):
        return {"draftId": id, "actorId": 1, "title": "new", "content": "text", "tags": "[]", "requestTime": minute(at), **fields}

    questions = table(spark, "question", *[{"id": i, "title": "old", "userId": 1, "updateTime": START, "isDelete": int(i == 12)} for i in (10, 11, 12)])
    users = table(spark, "oj_user", {"id": 1, "userRole": "user", "isDelete": 0}, {"id": 2, "userRole": "admin", "isDelete": 0}, {"id": 3, "userRole": "user", "isDelete": 0})
    drafts = table(spark, "question_draft", draft(20, 5), draft(21, 5, title=None), draft(10, 5))
    edits = table(
        spark, "question_edit",
        edit(1, 20, 4, title="too early"), edit(2, 20, 5, title="at once"), edit(3, 20, 9, answer="later"),
        edit(9, 10, 1, title="by time"), edit(4, 10, 0, title="not by number"), edit(4, 10, 0, title="not by number"),
        edit(5, 11, 7, title="before the delete"), edit(6, 11, 8, title="too late"), edit(7, 11, 6, actor=3, title="of another"), edit(8, 12, 1, title="deleted"),
    )
    actions = table(spark, "question_action", delete(1, 11, 7, actor=2), delete(2, 11, 9), delete(3, 10, 1, actor=3), delete(4, None, 1), delete(5, 20, 3))
    paths = upkeep.run_question_upkeep(questions, drafts, edits, actions, users, new_run_dir(spark, "requests"))
    catalogue = {r.id: (r.title, r.answer, r.isDelete, r.updateTime.astimezone(timezone.utc)) for r in spark.read.parquet(paths["question"]).collect()}
    assert catalogue == {
        10: ("by time", None, 0, minute(1)), 11: ("before the delete", None, 1, minute(7)),
        12: ("old", None, 1, START), 20: ("at once", "later", 0, minute(9)),
    }
    refused = {(r.kind, r.key): r.code for r in spark.read.parquet(paths["refused"]).collect()}
    assert refused == {
        ("draft", 21): 40000, ("draft", 10): 40000, ("edit", 1): 40400, ("edit", 6): 40400, ("edit", 7): 40101, ("edit", 8): 40400,
        ("delete", 2): 40400, ("delete", 3): 40101, ("delete", 4): 40000, ("delete", 5): 40400,
    }


def test_rejudging_the_written_tables_again_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    questions, edits, users, subs, replies = (
        read_table(spark, root, t) for t in ("question", "question_edit", "oj_user", "question_submit", "judge_execution")
    )
    paths = judge.run_rejudge_job(questions, edits, users, subs, replies, new_run_dir(spark, "rejudge"))
    written = {n: spark.read.parquet(p) for n, p in paths.items()}
    again = {r.submissionId for r in written["affected"].where("runAgain").collect()}
    snapshot = {r.id: r for r in written["question_submit"].drop("code").collect()}
    assert again and all((snapshot[i].status, snapshot[i].judgeInfo) == (0, "{}") for i in again)
    assert {r.submissionId for r in written["requests"].collect()} == again
    kept = replies.where(~replies.submissionId.isin(again))
    assert rows(written["judge_execution"].collect()) == rows(kept.collect())
    untouched = {r.id: r for r in subs.drop("code").collect() if r.id not in {a.submissionId for a in written["affected"].collect()}}
    assert untouched == {i: snapshot[i] for i in untouched} and len(snapshot) == subs.count()
    second = judge.run_rejudge_job(written["question"], edits, users, written["question_submit"], written["judge_execution"], new_run_dir(spark, "rejudge"))
    assert spark.read.parquet(second["affected"]).count() == 0


def test_new_limits_follow_stored_memory_and_time(spark):
    cases = '[{"input": "1", "output": "1"}]'
    questions = table(
        spark, "question",
        {"id": 1, "userId": 1, "isDelete": 0, "judgeCase": cases, "judgeConfig": '{"timeLimit": 100, "memoryLimit": 100}'},
        {"id": 2, "userId": 1, "isDelete": 0, "judgeCase": cases, "judgeConfig": '{"timeLimit": 100, "memoryLimit": 100}'},
    )
    edits = table(
        spark, "question_edit",
        {"seq": 1, "id": 1, "actorId": 1, "editTime": START, "judgeConfig": '{"memoryLimit": 50, "timeLimit": 200}'},
        {"seq": 2, "id": 2, "actorId": 1, "editTime": START, "judgeCase": '[{"output":"1","input":"1"}]'},
    )
    infos = {
        1: '{"message": "成功", "memory": 60, "time": 10}', 2: '{"message": "超时", "memory": 10, "time": 150}',
        3: '{"message": "答案错误", "memory": 60, "time": 10}', 4: '{"message": "成功", "time": 10}', 5: None,
    }
    subs = [{"id": i, "questionId": 1, "language": "go", "status": 2, "isDelete": 0, "judgeInfo": info} for i, info in infos.items()]
    subs.append({"id": 6, "questionId": 2, "language": "go", "status": 2, "isDelete": 0, "judgeInfo": infos[1]})
    users = table(spark, "oj_user")
    paths = judge.run_rejudge_job(questions, edits, users, table(spark, "question_submit", *subs), table(spark, "judge_execution"), new_run_dir(spark, "limits"))
    new = {r.submissionId: r.newMessage for r in spark.read.parquet(paths["affected"]).collect()}
    assert new == {1: "内存溢出", 2: "成功", 3: "答案错误", 4: "成功", 5: None}
    assert [tuple(r)[:2] for r in spark.read.parquet(paths["rejected_verdicts"]).collect()] == [(4, 50000)]

"""Table upkeep jobs: inserts, registrations, edits and comments, each writing a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.operators import requests as R
from practicelab.operators import threads as TH
from practicelab.operators import upkeep as U
from practicelab.sources.publish import new_run_dir, write_outputs, write_table
from practicelab.sources.tables import read_table


def ingest_questions(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each new-question request; writes the decisions and the new catalogue."""
    return spark.read.parquet(run_ingest_questions(spark, root)["decisions"])


def run_ingest_questions(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    """Write the decisions and a new question snapshot with accepted drafts appended."""
    run_dir = run_dir or new_run_dir(spark, "ingest_questions")
    decisions, rows = U.ingest_questions(read_table(spark, root, "question_draft"))
    snapshot = read_table(spark, root, "question").unionByName(rows)
    return {
        "decisions": write_table(decisions, f"{run_dir}/decisions"),
        "question": write_table(snapshot, f"{run_dir}/question"),
    }


def validate_question_edits(spark: SparkSession, root: str) -> DataFrame:
    """Check each partial question update against the edit rules."""
    return U.validate_question_edits(read_table(spark, root, "question_edit"))


def apply_question_edits(spark: SparkSession, root: str) -> DataFrame:
    """New question snapshot after valid, authorised edits (written with the refused edits).

    Returns the editable fields and updateTime of the written snapshot.
    """
    snap = spark.read.parquet(run_apply_question_edits(spark, root)["question"])
    return snap.select("id", "title", "content", "tags", "answer", "judgeCase", "judgeConfig", "updateTime")


def run_apply_question_edits(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    run_dir = run_dir or new_run_dir(spark, "apply_question_edits")
    snap, refused = U.apply_question_edits(
        read_table(spark, root, "question"), read_table(spark, root, "question_edit"), read_table(spark, root, "oj_user")
    )
    return {"question": write_table(snap, f"{run_dir}/question"), "refused": write_table(refused, f"{run_dir}/refused")}


def apply_user_edits(spark: SparkSession, root: str) -> DataFrame:
    """New user snapshot after profile and role edits (written with the refused edits).

    Returns the editable fields and updateTime of the written snapshot.
    """
    snap = spark.read.parquet(run_apply_user_edits(spark, root)["oj_user"])
    return snap.select("id", "userName", "userAvatar", "userProfile", "userRole", "updateTime")


def run_apply_user_edits(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    run_dir = run_dir or new_run_dir(spark, "apply_user_edits")
    snap, refused = U.apply_user_edits(read_table(spark, root, "oj_user"), read_table(spark, root, "user_edit"))
    return {"oj_user": write_table(snap, f"{run_dir}/oj_user"), "refused": write_table(refused, f"{run_dir}/refused")}


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each registration request in request order; writes the decisions and new users."""
    return spark.read.parquet(run_register_users(spark, root)["decisions"])


def run_register_users(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    """Write the decisions and a new user snapshot with the accepted accounts appended."""
    run_dir = run_dir or new_run_dir(spark, "register_users")
    users = read_table(spark, root, "oj_user")
    decisions, new_users = U.register_users(read_table(spark, root, "user_signup"), users)
    return {
        "decisions": write_table(decisions, f"{run_dir}/decisions"),
        "oj_user": write_table(users.unionByName(new_users), f"{run_dir}/oj_user"),
    }


def comment_requests(comments: DataFrame) -> DataFrame:
    """Stored comments read back as a batch of comment requests, the author being the actor."""
    return comments.select("id", "content", "questionId", "parentId", "userId", "createTime")


def add_comments(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject comment requests by content length, with the actor's name.

    The stored comments stand in as the request batch; the decisions and the
    accepted rows, stamped with the actor's name and avatar, are written.
    """
    comments, users = read_table(spark, root, "question_comment"), read_table(spark, root, "oj_user")
    decisions, rows = U.add_comments(comment_requests(comments), users)
    paths = write_outputs(spark, "add_comments", {"decisions": decisions, "accepted": rows})
    return spark.read.parquet(paths["decisions"])


def run_add_comments(spark: SparkSession, root: str, requests: DataFrame, run_dir: str | None = None) -> dict[str, str]:
    """Write decisions and a new comment snapshot with accepted requests appended."""
    run_dir = run_dir or new_run_dir(spark, "add_comments")
    comments, users = read_table(spark, root, "question_comment"), read_table(spark, root, "oj_user")
    decisions, rows = U.add_comments(requests, users)
    return {
        "decisions": write_table(decisions, f"{run_dir}/decisions"),
        "question_comment": write_table(comments.unionByName(rows), f"{run_dir}/question_comment"),
    }


def run_delete_comments(spark: SparkSession, root: str, requests: DataFrame, run_dir: str | None = None) -> dict[str, str]:
    """Write the comment snapshot after a batch of delete requests (``id``), and the refused ones."""
    snapshot, refused = U.delete_rows(read_table(spark, root, "question_comment"), requests)
    return write_outputs(spark, "delete_comments", {"question_comment": snapshot, "refused": refused}, run_dir)


def run_delete_users(spark: SparkSession, root: str, requests: DataFrame, run_dir: str | None = None) -> dict[str, str]:
    """Write the user snapshot after a batch of admins' delete requests (``actorId, id``), and the refused ones."""
    users = read_table(spark, root, "oj_user")
    snapshot, refused = U.delete_rows(users, requests, users)
    return write_outputs(spark, "delete_users", {"oj_user": snapshot, "refused": refused}, run_dir)


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    """Per question the forest of live comments with root, depth, path and children."""
    return TH.comment_threads(read_table(spark, root, "question_comment"))


def comment_thread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per question: live comments, threads, orphans, deepest reply and unreachable comments."""
    return TH.comment_thread_stats(read_table(spark, root, "question_comment"))


def run_question_upkeep(
    questions: DataFrame, drafts: DataFrame, edits: DataFrame, actions: DataFrame, users: DataFrame, run_dir: str
) -> dict[str, str]:
    """Write all decisions, the refused requests among them, the added questions and the new question snapshot."""
    spark = questions.sparkSession
    decisions, new_rows = R.judge_requests(questions, drafts, edits, actions.where("action = 'delete'"), users)
    paths = {"decisions": write_table(decisions, f"{run_dir}/decisions"), "added": write_table(new_rows, f"{run_dir}/added")}
    decisions, new_rows = spark.read.parquet(paths["decisions"]), spark.read.schema(questions.schema).parquet(paths["added"])
    refused = decisions.where("code is not null").select("kind", "key", "questionId", "actorId", F.col("at.time").alias("requestTime"), "code", "reason")
    return paths | write_outputs(
        spark, "question_upkeep_job", {"refused": refused, "question": R.updated_catalogue(questions, new_rows, edits, decisions)}, run_dir
    )


def question_upkeep_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after new questions, edits and deletes, each judged in the order in which they were requested."""
    tables = (read_table(spark, root, t) for t in ("question", "question_draft", "question_edit", "question_action", "oj_user"))
    paths = run_question_upkeep(*tables, new_run_dir(spark, "question_upkeep_job"))
    added = spark.read.parquet(paths["added"]).select("id", F.lit(True).alias("isNew"))
    return spark.read.parquet(paths["question"]).join(added, "id", "left").select(
        "id", F.coalesce("isNew", F.lit(False)).alias("isNew"), "isDelete", "userId", *U.QUESTION_EDIT_FIELDS, "updateTime"
    )

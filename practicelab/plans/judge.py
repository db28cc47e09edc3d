"""Grading queries and the batch judge job over recorded sandbox replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.functions import json as J
from practicelab.operators import grading as G
from practicelab.operators import rejudge as RJ
from practicelab.operators.upkeep import apply_question_edits
from practicelab.schemas import GRADED, WAITING
from practicelab.sources.publish import new_run_dir, write_outputs, write_table
from practicelab.sources.tables import read_table
from practicelab.streaming.intake import ingest_submissions


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "question_submit"),
        read_table(spark, root, "question"),
        read_table(spark, root, "judge_execution"),
    )


def waiting_verdicts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Verdicts and rejects for live waiting submissions with a reply."""
    subs, qs, ex = _tables(spark, root)
    waiting = subs.filter((F.col("isDelete") == 0) & (F.col("status") == WAITING))
    return G.grade(waiting, qs, ex)


def execution_requests(spark: SparkSession, root: str) -> DataFrame:
    """Code, language and case inputs of each submission ready for the code runner.

    Writes the requests and the rejected candidates; returns the written requests.
    """
    subs, qs, _ = _tables(spark, root)
    requests, rejected = G.execution_requests(subs, qs)
    paths = write_outputs(spark, "execution_requests", {"requests": requests, "rejected": rejected})
    return spark.read.parquet(paths["requests"])


def compare_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct recorded reply matches the expected outputs exactly and in order."""
    subs, qs, ex = _tables(spark, root)
    return G.compare_outputs(ex, subs, qs)


def grade_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Regrade every live submission with a recorded reply, whatever its status.

    Writes one results table (verdicts, and rejects with their code and reason);
    returns the verdicts read back from it.
    """
    subs, qs, ex = _tables(spark, root)
    results = G.grade_results(
        subs.filter(F.col("isDelete") == 0).select(F.col("id").alias("submissionId"), "language", "questionId")
        .join(G.first_replies(ex), "submissionId"),
        qs,
    )
    paths = write_outputs(spark, "grade_submissions", {"results": results})
    return G.split_results(spark.read.parquet(paths["results"]))[0]


def regrade_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored verdict of each graded submission next to the verdict its reply gives today."""
    subs, qs, ex = _tables(spark, root)
    graded = subs.filter((F.col("isDelete") == 0) & (F.col("status") == GRADED)).select(
        "id", "language", "questionId", J.verdict_message("judgeInfo").alias("storedMessage")
    ).filter(F.col("storedMessage").isNotNull())
    has_reply = graded.join(ex.select(F.col("submissionId").alias("id")), "id", "left_semi")
    verdicts, _ = G.grade(has_reply, qs, ex)
    return (
        has_reply.select(F.col("id").alias("submissionId"), "storedMessage")
        .join(verdicts.select("submissionId", F.col("message").alias("gradedMessage")), "submissionId", "left")
        .withColumn("agrees", F.coalesce(F.col("storedMessage") == F.col("gradedMessage"), F.lit(False)))
    )


def run_judge_job(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    """Grade waiting submissions and write a new submission snapshot plus verdicts and rejects.

    The input is never overwritten. Verdicts are written first and the
    snapshot is built from the written verdicts, so grading runs once.
    Rerunning on the new snapshot grades nothing, since no graded row is waiting.
    """
    run_dir = run_dir or new_run_dir(spark, "judge_job")
    subs, _, _ = _tables(spark, root)
    verdicts, rejected = waiting_verdicts(spark, root)
    vpath = write_table(verdicts, f"{run_dir}/verdicts")
    rpath = write_table(rejected, f"{run_dir}/rejected")
    snapshot = G.apply_verdicts(subs, spark.read.parquet(vpath)).drop("message", "memory", "time")
    spath = write_table(snapshot, f"{run_dir}/question_submit")
    return {"verdicts": vpath, "rejected": rpath, "question_submit": spath}


def judge_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the judge job and returns its verdicts ``submissionId, message, memory, time``."""
    return spark.read.parquet(run_judge_job(spark, root)["verdicts"])


def apply_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Submission snapshot after the judge job's verdicts: ``id, status, message, memory, time``."""
    subs, _, _ = _tables(spark, root)
    verdicts, _ = waiting_verdicts(spark, root)
    snapshot = write_table(G.apply_verdicts(subs, verdicts), f"{new_run_dir(spark, 'apply_verdicts')}/question_submit")
    return spark.read.parquet(snapshot).select("id", "status", "message", "memory", "time")


def run_submission_cycle(
    intake: DataFrame, submissions: DataFrame, questions: DataFrame, executions: DataFrame, run_dir: str
) -> dict[str, str]:
    """Add accepted requests to the submissions, then grade everything that waits and has a reply; returns the paths written.

    A request whose id the submissions already hold adds nothing, so running again on the
    written snapshot adds and grades nothing either.
    """
    spark = submissions.sparkSession
    accepted, rejected = ingest_submissions(intake, questions)
    added = write_table(accepted.join(submissions.select("id"), "id", "left_anti"), f"{run_dir}/added")
    paths = {"added": added, "rejected": write_table(rejected, f"{run_dir}/rejected")}
    table = submissions.unionByName(spark.read.schema(submissions.schema).parquet(added))
    waiting = table.filter((F.col("isDelete") == 0) & (F.col("status") == WAITING))
    chosen = waiting.select(F.col("id").alias("submissionId"), "language", "questionId").join(G.first_replies(executions), "submissionId")
    paths["results"] = write_table(G.grade_results(chosen, questions), f"{run_dir}/results")
    verdicts, ungraded = G.split_results(spark.read.parquet(paths["results"]))
    snapshot = G.apply_verdicts(table, verdicts).drop("message", "memory", "time")
    return paths | {
        "grading_rejected": write_table(ungraded, f"{run_dir}/grading_rejected"),
        "question_submit": write_table(snapshot, f"{run_dir}/question_submit"),
    }


def submission_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """From intake to verdict in one run; returns every row of the written submissions.

    Columns ``id, isNew, status, message, memory, time``; new rows came from the intake.
    """
    paths = run_submission_cycle(read_table(spark, root, "submit_intake"), *_tables(spark, root), new_run_dir(spark, "submission_cycle_job"))
    rows, added = spark.read.parquet(paths["question_submit"]), spark.read.parquet(paths["added"])
    message, memory, time = G.info_fields("judgeInfo")
    return rows.join(added.select("id", F.lit(True).alias("isNew")), "id", "left").select(
        "id", F.coalesce("isNew", F.lit(False)).alias("isNew"), "status", message.alias("message"), memory.alias("memory"), time.alias("time")
    )


def run_rejudge_job(
    questions: DataFrame, edits: DataFrame, users: DataFrame, submissions: DataFrame, executions: DataFrame, run_dir: str
) -> dict[str, str]:
    """Apply question edits and bring the submissions they affect in line; returns the paths written.

    Submissions to questions with new cases wait again, without their old replies and with a
    request for the code runner each. Running again on the written tables changes nothing.
    """
    spark = questions.sparkSession
    edited, refused = apply_question_edits(questions, edits, users)
    paths = {"question": write_table(edited, f"{run_dir}/question"), "refused_edits": write_table(refused, f"{run_dir}/refused_edits")}
    edited = spark.read.schema(questions.schema).parquet(paths["question"])
    changed = spark.read.parquet(write_table(RJ.changed_questions(questions, edited), f"{run_dir}/changed_questions"))
    rows = RJ.rejudged(submissions, changed)
    affected = rows.where("affected").select(
        F.col("id").alias("submissionId"), "questionId", F.col("newStatus").alias("status"), "oldMessage", "newMessage", "runAgain",
        F.col("rejectCode").alias("code"), "reason",
    )
    paths["affected"] = write_table(affected, f"{run_dir}/affected")
    affected = spark.read.parquet(paths["affected"])
    snapshot = write_table(RJ.rejudged_snapshot(rows, submissions.columns), f"{run_dir}/question_submit")
    again = affected.where("runAgain").select("submissionId")
    waiting = spark.read.schema(submissions.schema).parquet(snapshot).join(again.withColumnRenamed("submissionId", "id"), "id", "left_semi")
    requests, unready = G.execution_requests(waiting, edited)
    return paths | {"question_submit": snapshot} | write_outputs(spark, "rejudge_job", {
        "requests": requests,
        "rejected_requests": unready,
        "judge_execution": executions.join(again, "submissionId", "left_anti").select(*executions.columns),
        "rejected_verdicts": affected.where("code is not null").select("submissionId", "code", "reason"),
    }, run_dir)


def rejudge_job(spark: SparkSession, root: str) -> DataFrame:
    """Every submission to a question whose cases or limits were edited: its status, and its verdict before and after."""
    subs, questions, executions = _tables(spark, root)
    edits, users = read_table(spark, root, "question_edit"), read_table(spark, root, "oj_user")
    paths = run_rejudge_job(questions, edits, users, subs, executions, new_run_dir(spark, "rejudge_job"))
    return spark.read.parquet(paths["affected"]).select("submissionId", "questionId", "status", "oldMessage", "newMessage")

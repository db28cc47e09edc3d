"""Reporting, search and data-quality queries over a Parquet export of the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.operators import audit as AU
from practicelab.operators import catalog as C
from practicelab.operators import habits as H
from practicelab.operators import outcomes as O
from practicelab.operators import reports as R
from practicelab.sources.publish import new_run_dir, write_outputs, write_table
from practicelab.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def user_submit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: submissions made and submissions accepted, all rows counted."""
    (subs,) = _t(spark, root, "question_submit")
    return O.user_submit_stats(subs)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most accepted submissions, with totals and display names."""
    subs, users = _t(spark, root, "question_submit", "oj_user")
    return O.leaderboard(subs, users, 10)


def user_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per user: attempts, questions tried and solved, strict solves, activity span, languages."""
    (subs,) = _t(spark, root, "question_submit")
    return O.user_progress(O.attempt_outcomes(subs))


def question_solve_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per question: attempts, attempters, solvers, acceptance rate and difficulty tag."""
    subs, qs = _t(spark, root, "question_submit", "question")
    return O.question_solve_rates(O.attempt_outcomes(subs), qs)


def tag_acceptance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: questions, attempts, accepted attempts, attempters and solvers."""
    subs, qs = _t(spark, root, "question_submit", "question")
    return R.tag_acceptance_stats(O.attempt_outcomes(subs), qs)


def verdict_mix_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Share of each stored verdict per language among graded live submissions."""
    (subs,) = _t(spark, root, "question_submit")
    return R.verdict_mix_by_language(subs)


def runtime_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per question: approximate median and 95th percentile run time of accepted submissions."""
    (subs,) = _t(spark, root, "question_submit")
    return R.runtime_quantiles(subs)


def approx_distinct_solvers(spark: SparkSession, root: str) -> DataFrame:
    """Per question: approximate number of distinct users who solved it."""
    (subs,) = _t(spark, root, "question_submit")
    return R.approx_distinct_solvers(subs)


def question_counters(spark: SparkSession, root: str) -> DataFrame:
    """Submission and acceptance counters of every question, recomputed from the submissions.

    Writes the counters and a new question snapshot carrying them; returns the written counters.
    """
    return spark.read.parquet(run_question_counters(spark, root)["counters"])


def run_question_counters(spark: SparkSession, root: str) -> dict[str, str]:
    """Write the recomputed counters, then a new question snapshot built from the written counters."""
    qs, subs = _t(spark, root, "question", "question_submit")
    run_dir = new_run_dir(spark, "question_counters")
    counters = write_outputs(spark, "question_counters", {"counters": R.question_counters(qs, subs)}, run_dir)
    fresh = spark.read.parquet(counters["counters"])
    snapshot = qs.join(fresh.select("id", F.col("submitNum").alias("_s"), F.col("acceptedNum").alias("_a")), "id", "left")
    snapshot = snapshot.select(
        *[F.col("_s").cast("int").alias(c) if c == "submitNum" else F.col("_a").cast("int").alias(c)
          if c == "acceptedNum" else F.col(c) for c in qs.columns]
    )
    return {**counters, **write_outputs(spark, "question_counters", {"question": snapshot}, run_dir)}


def execution_reply_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per replied submission: copies, distinct replies, reply span, conflicts and known ids."""
    ex, subs, intake = _t(spark, root, "judge_execution", "question_submit", "submit_intake")
    return R.execution_reply_summary(ex, subs, intake)


def decoded_catalog(spark: SparkSession, root: str) -> DataFrame:
    (qs,) = _t(spark, root, "question")
    return AU.load_question_catalog(qs)


def load_question_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Questions with JSON decoded once and undecodable columns listed; writes the quarantine too."""
    return spark.read.parquet(run_load_question_catalog(spark, root)["catalog"])


def run_load_question_catalog(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    """Write the decoded catalogue and a quarantine of rows with undecodable JSON."""
    run_dir = run_dir or new_run_dir(spark, "load_question_catalog")
    path = write_table(decoded_catalog(spark, root), f"{run_dir}/catalog")
    cat = spark.read.parquet(path)
    quarantine = write_table(cat.filter(F.size("badJson") > 0), f"{run_dir}/quarantine")
    return {"catalog": path, "quarantine": quarantine}


def decoded_submissions(spark: SparkSession, root: str) -> DataFrame:
    (subs,) = _t(spark, root, "question_submit")
    return AU.load_submissions(subs)


def load_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions with judgeInfo decoded once, grading state and language validity; writes the quarantine too."""
    return spark.read.parquet(run_load_submissions(spark, root)["submissions"])


def run_load_submissions(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    """Write the decoded submissions and a quarantine of malformed judgeInfo rows."""
    run_dir = run_dir or new_run_dir(spark, "load_submissions")
    path = write_table(decoded_submissions(spark, root), f"{run_dir}/submissions")
    quarantine = write_table(
        spark.read.parquet(path).filter(F.col("infoState") == "malformed"), f"{run_dir}/quarantine"
    )
    return {"submissions": path, "quarantine": quarantine}


def public_user_export(spark: SparkSession, root: str) -> DataFrame:
    """Live users with public profile fields only."""
    (users,) = _t(spark, root, "oj_user")
    return C.user_view(users.filter(F.col("isDelete") == 0))


def duplicate_live_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts held by more than one live user."""
    (users,) = _t(spark, root, "oj_user")
    return AU.duplicate_live_accounts(users)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows referring to users, questions, comments or submissions that are missing or deleted."""
    qs, subs, comments, users, ex, intake = _t(
        spark, root, "question", "question_submit", "question_comment", "oj_user", "judge_execution", "submit_intake"
    )
    return AU.referential_integrity_report(qs, subs, comments, users, ex, intake)


def malformed_json_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored or requested JSON value that does not decode to its expected shape."""
    qs, subs, recs, edits, drafts = _t(
        spark, root, "question", "question_submit", "question_recommendations", "question_edit", "question_draft"
    )
    return AU.malformed_json_report(qs, subs, recs, edits, drafts)


# Search pages as the public pages request them.
QUESTION_SEARCH = C.QuestionQuery(title="ii", tags=["简单"])
QUESTION_PAGE = C.PageRequest("createTime", True, 1, 20, C.MAX_PUBLIC_PAGE)
SUBMISSION_SEARCH = {"language": "java", "status": 2, "user_id": None}
SUBMISSION_PAGE = C.PageRequest("createTime", True, 3, 10)
USER_SEARCH = C.UserQuery(user_role="user", user_name="tree")
USER_PAGE = C.PageRequest("createTime", False, 1, 20, C.MAX_PUBLIC_PAGE)


def question_page(spark: SparkSession, root: str) -> DataFrame:
    """One page of the public question search, with author names, positions and the total."""
    qs, users = _t(spark, root, "question", "oj_user")
    return C.question_page(qs, users, QUESTION_SEARCH, QUESTION_PAGE)


def submission_page(spark: SparkSession, root: str) -> DataFrame:
    """One page of the submission search, without submitter ids."""
    (subs,) = _t(spark, root, "question_submit")
    return C.submission_page(subs, SUBMISSION_PAGE, **SUBMISSION_SEARCH)


def user_page(spark: SparkSession, root: str) -> DataFrame:
    """One page of the public user search, public fields only."""
    (users,) = _t(spark, root, "oj_user")
    return C.user_page(users, USER_SEARCH, USER_PAGE)


def attempt_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of each user's live attempts on each question, newest first."""
    (subs,) = _t(spark, root, "question_submit")
    return C.attempt_pages(subs)


def attempt_history(spark: SparkSession, root: str) -> DataFrame:
    """For every attempted (user, question), the newest ten live attempts with the pair's total."""
    (subs,) = _t(spark, root, "question_submit")
    return C.attempt_history(subs, 10)


def question_get_vo(spark: SparkSession, root: str) -> DataFrame:
    """Answers to question read requests: public view and author name; writes the rejected requests."""
    actions, qs, users = _t(spark, root, "question_action", "question", "oj_user")
    rows, rejected = C.question_reads(actions, qs, users)
    paths = write_outputs(spark, "question_get_vo", {"rows": rows, "rejected": rejected})
    return spark.read.parquet(paths["rows"])


def question_access_check(spark: SparkSession, root: str) -> DataFrame:
    """Edit and delete requests split into allowed and refused, with the refusal code."""
    actions, qs, users = _t(spark, root, "question_action", "question", "oj_user")
    return C.owned_or_admin(actions, qs, users).select("requestId", "action", "accepted", "code")


def deleted_question_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The question snapshot after allowed deletes, and the refused requests."""
    actions, qs, users = _t(spark, root, "question_action", "question", "oj_user")
    checked = C.owned_or_admin(actions, qs, users)
    allowed = checked.filter((F.col("action") == "delete") & F.col("accepted")).select(F.col("questionId").alias("id"))
    refused = checked.filter(~F.col("accepted")).select("requestId", "action", "code", "reason")
    return C.soft_delete(qs, allowed), refused


def run_soft_delete_questions(spark: SparkSession, root: str, run_dir: str | None = None) -> dict[str, str]:
    """Write the new question snapshot and the refused requests."""
    run_dir = run_dir or new_run_dir(spark, "soft_delete_questions")
    snap, refused = deleted_question_snapshot(spark, root)
    return {
        "question": write_table(snap, f"{run_dir}/question"),
        "refused": write_table(refused, f"{run_dir}/refused"),
    }


def soft_delete_questions(spark: SparkSession, root: str) -> DataFrame:
    """Runs the delete job and returns ``id, isDelete`` of the new snapshot."""
    return spark.read.parquet(run_soft_delete_questions(spark, root)["question"]).select("id", "isDelete")


def stale_counters(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose stored submission or acceptance counters are out of date, with both values."""
    qs, subs = _t(spark, root, "question", "question_submit")
    return R.stale_counters(qs, subs)


def reply_latency_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language: replied live submissions, mean and worst seconds to the first reply, late replies."""
    subs, ex = _t(spark, root, "question_submit", "judge_execution")
    return R.reply_latency_by_language(subs, ex)


def judge_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of submission: live submissions still waiting or running, and those with no reply yet."""
    subs, ex = _t(spark, root, "question_submit", "judge_execution")
    return R.judge_backlog(subs, ex)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up week, the share of users who still submit code one, two and more weeks later."""
    users, subs = _t(spark, root, "oj_user", "question_submit")
    return H.weekly_retention(users, subs)


def related_questions(spark: SparkSession, root: str) -> DataFrame:
    """For each live question, the ten others that were most often solved by the same users."""
    subs, qs = _t(spark, root, "question_submit", "question")
    return H.related_questions(O.implicit_ratings(O.attempt_outcomes(subs)), qs)

"""Collaborative filtering, the nightly hybrid job, and reading published lists back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.operators import als as A
from practicelab.operators import lists as L
from practicelab.operators import outcomes as O
from practicelab.operators.tags import Ranking
from practicelab.plans.recommend import content_ranking, tag_ranking
from practicelab.sources.publish import new_run_dir, publish, published_table, read_published, write_outputs, write_table
from practicelab.sources.tables import read_table

#: Seed of the factor model and of the random fallback lists.
SEED = 42


def _outcomes(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Outcomes written once per run: every later stage reads the same narrow table."""
    subs = read_table(spark, root, "question_submit")
    path = write_table(O.attempt_outcomes(subs), f"{run_dir}/outcomes")
    return spark.read.parquet(path)


def _model(spark: SparkSession, outs: DataFrame, run_dir: str) -> A.FactorModel:
    users, questions = A.encode_ids(outs)
    upath = write_table(users, f"{run_dir}/user_codes")
    qpath = write_table(questions, f"{run_dir}/question_codes")
    return A.fit_als(O.implicit_ratings(outs), spark.read.parquet(upath), spark.read.parquet(qpath), SEED)


def encode_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based codes of user and question ids, most frequent first."""
    run_dir = new_run_dir(spark, "encode_ids")
    users, questions = A.encode_ids(_outcomes(spark, root, run_dir))
    return users.unionByName(questions)


def fit_als(spark: SparkSession, root: str) -> DataFrame:
    """Fits the factor model on strict-solve ratings; returns ``kind, id, features`` per rated id."""
    run_dir = new_run_dir(spark, "fit_als")
    fm = _model(spark, _outcomes(spark, root, run_dir), run_dir)
    return spark.read.parquet(write_table(A.factors(fm), f"{run_dir}/factors"))


def als_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Each rated user's ten highest-scoring questions, solved ones included."""
    run_dir = new_run_dir(spark, "als_recommend")
    fm = _model(spark, _outcomes(spark, root, run_dir), run_dir)
    return spark.read.parquet(write_table(A.recommend(fm, 10), f"{run_dir}/als"))


def als_recommend_unsolved(spark: SparkSession, root: str) -> DataFrame:
    """Each rated user's ten best questions not strictly solved."""
    run_dir = new_run_dir(spark, "als_recommend_unsolved")
    outs = _outcomes(spark, root, run_dir)
    fm = _model(spark, outs, run_dir)
    solved = O.solved_keys(outs, strict=True)
    return spark.read.parquet(write_table(A.recommend_unsolved(fm, solved, 10), f"{run_dir}/als"))


def write_blended(spark: SparkSession, outs: DataFrame, content: Ranking, run_dir: str) -> dict[str, str]:
    """ALS picks, content picks and their blend, ten per user, from written outcomes; returns the paths.

    The model is fitted once; each stage reads the previous stage's written output. Of content
    picks with equal scores, only those that can get into a list are written.
    """
    als_path = write_table(A.recommend(_model(spark, outs, run_dir), 10), f"{run_dir}/als")
    content_path = write_table(content.questions("contentScore", first=10), f"{run_dir}/content")
    blended = L.top_positions(
        L.blend_max(spark.read.parquet(als_path), spark.read.parquet(content_path)), "finalScore", 10
    ).select("userId", "questionId", "finalScore", F.col("position").cast("int").alias("position"))
    return {"als": als_path, "content": content_path, "final": write_table(blended, f"{run_dir}/final")}


def run_hybrid_recommend_job(
    spark: SparkSession, root: str, target: str | None = None, run_dir: str | None = None
) -> dict[str, str]:
    """Blend ALS and content picks, keep ten per user, publish one JSON list per user.

    The lists replace those at ``target`` when the new version commits.
    """
    run_dir = run_dir or new_run_dir(spark, "hybrid_recommend_job")
    outs = _outcomes(spark, root, run_dir)
    paths = write_blended(spark, outs, content_ranking(outs, read_table(spark, root, "question")), run_dir)
    lists = L.pack_scored_lists(spark.read.parquet(paths["final"]))
    return paths | {"published": publish(lists, target or published_table(spark, "question_recommendations"))}


def hybrid_recommend_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the hybrid job; returns ``userId, questionId, finalScore, position``."""
    return spark.read.parquet(run_hybrid_recommend_job(spark, root)["final"])


def serve_published(spark: SparkSession, root: str, target: str) -> DataFrame:
    """What every live user is shown from the table published at ``target``: their list's live questions, or random ones."""
    users, questions = read_table(spark, root, "oj_user"), read_table(spark, root, "question")
    return L.resolve_recommendations(users, read_published(spark, target), questions, 10, SEED)[0]


def recommendation_refresh_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes new blended lists over the old ones, then serves every live user from the published table.

    Returns ``userId, questionId, source, position, finalScore``, as written.
    """
    target = target or published_table(spark, "question_recommendations")
    run_dir = new_run_dir(spark, "recommendation_refresh_job")
    run_hybrid_recommend_job(spark, root, target, run_dir)
    return spark.read.parquet(write_table(serve_published(spark, root, target), f"{run_dir}/served"))


def resolve_recommendations_with_rejects(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    users, lists, qs = (read_table(spark, root, n) for n in ("oj_user", "question_recommendations", "question"))
    return L.resolve_recommendations(users, lists, qs, 10, SEED)


def resolve_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every live user's stored list resolved to live questions, or a random fallback list.

    Writes the rows and the rejected users (code 50000); returns the written rows.
    """
    rows, rejected = resolve_recommendations_with_rejects(spark, root)
    paths = write_outputs(spark, "resolve_recommendations", {"rows": rows.drop("finalScore"), "rejected": rejected})
    return spark.read.parquet(paths["rows"])


def cold_start_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ten distinct random live questions per live user, repeatable for a seed."""
    users, qs = read_table(spark, root, "oj_user"), read_table(spark, root, "question")
    return L.cold_start_sample(users, qs, 10, SEED)


def recommendation_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stored list: decode state and counts of live, deleted, unknown, null and repeated entries."""
    lists, qs = read_table(spark, root, "question_recommendations"), read_table(spark, root, "question")
    return L.recommendation_list_audit(lists, qs)


#: Lists are computed from what came before this time and judged by what came after.
CUTOFF = "2024-10-01 00:00:00+00:00"


def recommender_backtest(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Precision and recall of each recommender's lists as of ``cutoff``, by what users went on to solve."""
    run_dir, questions = new_run_dir(spark, "recommender_backtest"), read_table(spark, root, "question")
    at = F.to_timestamp(F.lit(cutoff))
    outs = _outcomes(spark, root, run_dir)
    past = outs.where(F.col("createTime") < at)
    tag, content = tag_ranking(past, questions), content_ranking(past, questions)
    blended = spark.read.parquet(write_blended(spark, past, content, run_dir)["final"])
    later = spark.read.parquet(write_table(O.first_solved_from(outs, at), f"{run_dir}/solved_later"))
    return L.list_accuracy({"tag": tag.hits(later), "content": content.hits(later), "hybrid": L.hits(blended, later)}, later)

"""Recommendation queries and the nightly tag job.

Each query takes ``(spark, root)``, where ``root`` is the folder of a Parquet
export of the platform tables, and returns a DataFrame. Job functions also
write their published and side tables and return the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from practicelab.operators import outcomes as O
from practicelab.operators import tags as TG
from practicelab.operators.lists import pack_id_lists
from practicelab.sources.publish import new_run_dir, publish, published_table, write_table
from practicelab.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "question_submit"), read_table(spark, root, "question")


def attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Live submissions carrying a verdict message, with the success flag."""
    subs = read_table(spark, root, "question_submit")
    return O.attempt_outcomes(subs).select("id", "userId", "questionId", "status", "message", "isSuccess")


def solved_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per solved (user, question): first solve time and whether a strict solve exists."""
    return O.solved_pairs(O.attempt_outcomes(read_table(spark, root, "question_submit")))


def implicit_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The binary matrix the factor model trains on: one row per strictly solved pair."""
    return O.implicit_ratings(O.attempt_outcomes(read_table(spark, root, "question_submit")))


def question_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per text tag occurrence of each question, with its array position."""
    return TG.question_tags(read_table(spark, root, "question"))


def user_weak_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, tag): failed attempts F counted per tag occurrence, and ln(1 + F)."""
    subs, qs = _inputs(spark, root)
    failed = O.failed_attempts(O.attempt_outcomes(subs))
    return TG.error_tag_weights(failed, TG.question_tags(qs)).select(
        "userId", "tag", "failedAttempts", "tagScore"
    )


def signed_tag_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, tag): 0.7 ln(1 + strict failures) - 0.3 ln(1 + distinct strict solves)."""
    subs, qs = _inputs(spark, root)
    return TG.signed_tag_weights(O.attempt_outcomes(subs), TG.question_tags(qs)).select(
        "userId", "tag", "failures", "solved", "tagScore"
    )


def tag_candidate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every (user, question) sharing a weighted tag, with its match score and a solved flag."""
    subs, qs = _inputs(spark, root)
    pairs = TG.materialised_pair_stats(O.attempt_outcomes(subs))
    weights = TG.weights_from(pairs, TG.question_tags(qs), signed=False)
    candidates = TG.all_candidates(weights, TG.question_tagsets(qs), TG.solved_from(pairs, strict=False))
    return candidates.select("userId", "questionId", F.col("score").alias("matchScore"), "solved")


def tag_recommend(submissions: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """``userId, questionId, matchScore, rank``: what each user most often fails at, unsolved.

    Weights are ln(1 + failed attempts) per tag; solved pairs (lenient success)
    are removed before ranking; ties share a rank.
    """
    return tag_from_outcomes(O.attempt_outcomes(submissions), questions, k)


def tag_from_outcomes(outcomes: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The tag job's picks from already derived outcomes (see :func:`tag_recommend`)."""
    return tag_ranking(outcomes, questions, k).questions("matchScore")


def tag_ranking(outcomes: DataFrame, questions: DataFrame, k: int = 10) -> TG.Ranking:
    """The tag job's picks as each user's tag sets."""
    pairs = TG.materialised_pair_stats(outcomes)
    weights = TG.weights_from(pairs, TG.question_tags(questions), signed=False)
    return TG.rank_sets(weights, TG.question_tagsets(questions), TG.solved_from(pairs, False), k)


def content_recommend_rows(submissions: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """``userId, questionId, contentScore, rank`` from signed tag weights; strict solves removed."""
    return content_from_outcomes(O.attempt_outcomes(submissions), questions, k)


def content_from_outcomes(outcomes: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """Content picks from already derived outcomes (see :func:`content_recommend_rows`)."""
    return content_ranking(outcomes, questions, k).questions("contentScore")


def content_ranking(outcomes: DataFrame, questions: DataFrame, k: int = 10) -> TG.Ranking:
    """Content picks as each user's tag sets."""
    pairs = TG.materialised_pair_stats(outcomes)
    weights = TG.weights_from(pairs, TG.question_tags(questions), signed=True)
    return TG.rank_sets(weights, TG.question_tagsets(questions), TG.solved_from(pairs, True), k)


def diagnostics_from(
    pairs: DataFrame, questions: DataFrame, weights: DataFrame, tagsets: DataFrame, ranked: DataFrame
) -> DataFrame:
    """The tag job's counts as one ``metric, userId, value`` table, from the job's own intermediates.

    A user has a candidate when one of the user's weighted tags occurs in some
    tag set; a user keeps a candidate after exclusion exactly when the ranked
    output holds a row for the user (rank 1 always survives the cut).
    """
    null_user = F.lit(None).cast("long").alias("userId")

    def total(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), null_user, "value")

    per_user = weights.groupBy("userId").agg(F.count_distinct("tag").alias("value")).select(
        F.lit("tags_per_user").alias("metric"), "userId", "value"
    )
    set_tags = tagsets.select(F.explode("tagset").alias("tag")).distinct()
    with_cand = weights.join(set_tags, "tag", "left_semi").select("userId").distinct()
    failed = pairs.agg(F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("value")).select(
        F.lit("failed_attempts").alias("metric"), null_user, "value"
    )
    return (
        failed
        .unionByName(total(questions, "questions"))
        .unionByName(per_user)
        .unionByName(total(with_cand, "users_with_candidates"))
        .unionByName(total(ranked.select("userId").distinct(), "users_after_exclusion"))
    )


def recommender_diagnostics(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """The tag job's counts: failures, questions, weighted tags per user, users before and after exclusion."""
    pairs = TG.materialised_pair_stats(O.attempt_outcomes(submissions))
    weights = TG.weights_from(pairs, TG.question_tags(questions), signed=False)
    tagsets = TG.question_tagsets(questions)
    ranked = TG.top_k_candidates(weights, tagsets, TG.solved_from(pairs, False), 10, "matchScore")
    return diagnostics_from(pairs, questions, weights, tagsets, ranked)


def content_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Per user the up to ten (more on ties) best unsolved questions by signed tag affinity."""
    subs, qs = _inputs(spark, root)
    return content_recommend_rows(subs, qs)


def content_lists_id_text_order(spark: SparkSession, root: str) -> DataFrame:
    """Content picks cut to ten per user by descending id text, for parity with lists published in that order."""
    subs, qs = _inputs(spark, root)
    rows = content_recommend_rows(subs, qs)
    w = Window.partitionBy("userId").orderBy(F.col("questionId").cast("string").desc())
    return (
        rows.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= 10)
        .select("userId", "questionId", "position", "contentScore")
    )


def recommender_diagnostics_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts reported by the tag job."""
    subs, qs = _inputs(spark, root)
    return recommender_diagnostics(subs, qs)


def tag_lists(ranked: DataFrame) -> DataFrame:
    """The published form of the tag job: one JSON array of question ids per user."""
    return pack_id_lists(ranked)


def tag_lists_published(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the published lists by today's: one JSON list of question ids per user, ordered by rank then id."""
    subs, qs = _inputs(spark, root)
    return spark.read.parquet(publish(tag_lists(tag_recommend(subs, qs)), published_table(spark, "tag_recommendations")))


def run_tag_recommend_job(
    spark: SparkSession, root: str, target: str | None = None, run_dir: str | None = None
) -> dict[str, str]:
    """The nightly tag job: rank, publish the lists, write the diagnostics.

    The per-(user, question) statistics are written once (one scan of the
    submissions) and every later stage reads them, so scoring runs a single
    time and the diagnostics come from the same intermediates. Returns the
    paths written.
    """
    run_dir = run_dir or new_run_dir(spark, "tag_recommend_job")
    subs, qs = _inputs(spark, root)
    pairs = spark.read.parquet(write_table(TG.pair_stats(O.attempt_outcomes(subs)), f"{run_dir}/pairs"))
    weights = TG.weights_from(pairs, TG.question_tags(qs), signed=False)
    tagsets = TG.question_tagsets(qs)
    ranked_path = write_table(
        TG.top_k_candidates(weights, tagsets, TG.solved_from(pairs, False), 10, "matchScore"),
        f"{run_dir}/ranked",
    )
    ranked = spark.read.parquet(ranked_path)
    published = publish(tag_lists(ranked), target or published_table(spark, "tag_recommendations"))
    diag = write_table(diagnostics_from(pairs, qs, weights, tagsets, ranked), f"{run_dir}/diagnostics")
    return {"ranked": ranked_path, "published": published, "diagnostics": diag}


def tag_recommend_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the tag job and returns its ranked rows ``userId, questionId, matchScore, rank``."""
    paths = run_tag_recommend_job(spark, root)
    return spark.read.parquet(paths["ranked"])

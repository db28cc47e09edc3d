"""Factor model: exact 64-bit ids, per-user limits, scores as factor products, planted groups."""

import time

import numpy as np
from pyspark.sql import functions as F

from practicelab.operators import als as A
from practicelab.operators.numbering import dense_number

BIG = 1_800_000_000_000_000_000  # above 2^53


def _ratings(spark):
    # Made-up solves: two groups of users, each solving only its own group's questions.
    rows = []
    for u in range(12):
        group = u % 2
        for q in range(8):
            if q % 2 == group and (u + q) % 5 != 0:
                rows.append((BIG + u, BIG + 1000 + q, 1))
    return spark.createDataFrame(rows, "userId long, questionId long, rating int")


def _model(spark):
    ratings = _ratings(spark)
    outcomes = ratings.select("userId", "questionId")
    users, questions = A.encode_ids(outcomes)
    return ratings, A.fit_als(ratings, users, questions, seed=7)


def test_dense_number_matches_a_global_order(spark):
    df = spark.range(0, 500, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 503)
    got = dense_number(df, [F.col("k").desc(), F.col("id")], "n").orderBy("n").collect()
    expected = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.n for r in got] == list(range(500))
    assert [(r.k, r.id) for r in got] == expected


def test_recommendations(spark):
    ratings, fm = _model(spark)
    recs = A.recommend(fm, 3).collect()
    rated_users = {r.userId for r in ratings.collect()}
    rated_items = {r.questionId for r in ratings.collect()}
    assert {r.userId for r in recs} == rated_users
    assert all(r.questionId in rated_items for r in recs)
    per_user = {}
    for r in recs:
        per_user.setdefault(r.userId, []).append(r)
    assert all(len(v) == 3 for v in per_user.values())
    # Planted groups: each user's best pick belongs to the user's own group.
    for u, picks in per_user.items():
        best = max(picks, key=lambda r: r.alsScore)
        assert (best.questionId - BIG - 1000) % 2 == (u - BIG) % 2
    # Scores are dot products of the fitted factors.
    f = {(r.kind, r.id): np.array(r.features) for r in A.factors(fm).collect()}
    r0 = recs[0]
    assert abs(float(f[("user", r0.userId)] @ f[("question", r0.questionId)]) - r0.alsScore) < 1e-4


def test_unsolved_picks_exclude_solved(spark):
    ratings, fm = _model(spark)
    picks = A.recommend_unsolved(fm, ratings.select("userId", "questionId"), 2).collect()
    solved = {(r.userId, r.questionId) for r in ratings.collect()}
    assert picks and not {(r.userId, r.questionId) for r in picks} & solved
    assert len({(r.userId, r.questionId) for r in picks}) == len(picks)


def test_unsolved_picks_of_a_user_who_solved_most(spark):
    # Made-up solves: one user solved nearly all questions.
    rows = [(u, q, 1) for u in range(30) for q in range(40) if (u * 7 + q) % 5 == 0 or (u == 0 and q > 1)]
    ratings = spark.createDataFrame(rows, "userId long, questionId long, rating int")
    fm = A.fit_als(ratings, *A.encode_ids(ratings), seed=7)
    factors = {(r.kind, r.id): np.array(r.features) for r in A.factors(fm).collect()}
    solved, picks = {(u, q) for u, q, _ in rows}, A.recommend_unsolved(fm, ratings.select("userId", "questionId"), 3)
    assert "TopByKey" not in (plan := picks._jdf.queryExecution().toString()) and "collect_top_k" not in plan
    got = {u: [] for u in range(30)}
    for r in picks.collect():
        got[r.userId].append((r.alsScore, r.questionId))
    for u, own in got.items():
        best = sorted((float(factors["user", u] @ factors["question", q]) for q in range(40) if (u, q) not in solved), reverse=True)[:3]
        assert np.allclose(sorted((s for s, _ in own), reverse=True), best, atol=1e-5) and not {(u, q) for _, q in own} & solved


def test_files_of_finished_shuffles_are_removed_while_a_model_is_fitted(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {name for name in str(disk.getAllFiles().mkString(" ")).split() if "shuffle_" in name}

    before = shuffled()
    spark.range(100).repartition(3).write.format("noop").mode("overwrite").save()
    finished = shuffled() - before
    assert finished
    with A.shuffles_removed(spark, every=0.2):
        deadline = time.monotonic() + 30
        while finished & shuffled() and time.monotonic() < deadline:
            time.sleep(0.2)
    assert not finished & shuffled()

"""Implicit-feedback matrix factorisation over strict solves (Hu, Koren and Volinsky, ICDM 2008).

Spark's ALS needs 32-bit ids, while platform ids are 64-bit values above 2^53.
:func:`encode_ids` numbers users and questions densely, most active first, with
a range-partitioned numbering (no single-task window, no driver-side label
list); the same materialised dictionaries decode the recommendations, so ids
come back exactly.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from practicelab.operators.blocks import CELLS, each_pair, highest, named, packed
from practicelab.operators.numbering import dense_number
from practicelab.sources.publish import checkpoint_root, new_run_dir

RANK, MAX_ITER, REG_PARAM, ALPHA = 50, 15, 0.01, 1.0

#: Blocks on either side of the rating matrix. A fixed number, as the fitted factors depend on it.
BLOCKS = 32
#: Users or questions whose factors are compared at a time.
BLOCK_ROWS = 4096
#: Seconds between two removals of shuffle files while a model is fitted.
CLEAN_EVERY = 5.0


def _dictionary(outcomes: DataFrame, column: str, kind: str) -> DataFrame:
    counts = outcomes.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("outcomes")
    )
    numbered = dense_number(counts, [F.col("outcomes").desc(), F.col("id").cast("string").asc()], "idx")
    return numbered.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int").alias("idx"), "outcomes")


def encode_ids(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(users, questions)`` dictionaries ``kind, id, idx, outcomes`` fitted on all outcomes.

    Codes are 0-based and dense per kind: most outcomes first, ties by the
    id's decimal text ascending.
    """
    return _dictionary(outcomes, "userId", "user"), _dictionary(outcomes, "questionId", "question")


@dataclass
class FactorModel:
    """A fitted ALS model with the dictionaries that translate its codes; without any rating there is no model."""

    model: ALSModel | None
    users: DataFrame
    questions: DataFrame


@contextmanager
def shuffles_removed(spark: SparkSession, every: float = CLEAN_EVERY) -> Iterator[None]:
    """Frees the disk of finished shuffles ``every`` so many seconds.

    Spark removes a shuffle's files once its driver has collected the last reference to it,
    which by itself may take half an hour; each of a model's iterations ships all factors.
    """
    done = threading.Event()

    def clean() -> None:
        while not done.wait(every):
            spark.sparkContext._jvm.System.gc()

    cleaner = threading.Thread(target=clean, daemon=True)
    cleaner.start()
    try:
        yield
    finally:
        done.set()
        cleaner.join()


def fit_als(ratings: DataFrame, users: DataFrame, questions: DataFrame, seed: int = 42, blocks: int = BLOCKS) -> FactorModel:
    """Fit implicit ALS (rank 50, 15 iterations, regParam 0.01, alpha 1.0) on ``userId, questionId, rating``.

    Raise ``blocks`` for a larger cluster; the factors are the same on any cluster for the same number.
    """
    checkpoint_root(ratings.sparkSession)
    u = users.select(F.col("id").alias("userId"), F.col("idx").alias("u"))
    q = questions.select(F.col("id").alias("questionId"), F.col("idx").alias("q"))
    coded = ratings.join(u, "userId").join(q, "questionId").select("u", "q", F.col("rating").cast("float"))
    # The order of rows decides how factors are summed, so it must not depend on the cluster.
    coded = coded.repartitionByRange(blocks, "u", "q").sortWithinPartitions("u", "q").checkpoint()
    if coded.isEmpty():
        return FactorModel(None, users, questions)
    als = ALS(
        rank=RANK, maxIter=MAX_ITER, regParam=REG_PARAM, alpha=ALPHA, implicitPrefs=True,
        userCol="u", itemCol="q", ratingCol="rating", coldStartStrategy="drop", seed=seed,
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=1,  # what a checkpoint replaces can be removed
    )
    with shuffles_removed(ratings.sparkSession):
        return FactorModel(als.fit(coded), users, questions)


def factors(fm: FactorModel) -> DataFrame:
    """``kind, id, features``: the fitted factor of every rated user and question, by original id."""
    if fm.model is None:
        return fm.users.sparkSession.createDataFrame([], "kind string, id bigint, features array<float>")
    u = fm.model.userFactors.withColumnRenamed("id", "idx").join(fm.users, "idx")
    q = fm.model.itemFactors.withColumnRenamed("id", "idx").join(fm.questions, "idx")
    return u.select("kind", "id", "features").unionByName(q.select("kind", "id", "features"))


def _decode(recs: DataFrame, fm: FactorModel) -> DataFrame:
    flat = recs.select("u", F.explode("recommendations").alias("r")).select(
        "u", F.col("r.q").alias("q"), F.col("r.rating").alias("alsScore")
    )
    u = fm.users.select(F.col("idx").alias("u"), F.col("id").alias("userId"))
    q = fm.questions.select(F.col("idx").alias("q"), F.col("id").alias("questionId"))
    return flat.join(u, "u").join(q, "q").select("userId", "questionId", "alsScore")


def recommend(fm: FactorModel, k: int = 10) -> DataFrame:
    """``userId, questionId, alsScore``: each rated user's k highest-scoring rated questions."""
    if fm.model is None:
        return fm.users.sparkSession.createDataFrame([], "userId bigint, questionId bigint, alsScore float")
    return _decode(fm.model.recommendForAllUsers(k), fm)


def preference_block(users: pa.StructArray, questions: pa.StructArray, k: int) -> Iterator[pa.RecordBatch]:
    """``u, q, alsScore``: each user's ``k`` best questions of two blocks, ties included, without those in ``solved``."""

    def matrix(rows: pa.StructArray) -> np.ndarray:
        return rows.field("features").flatten().to_numpy().reshape(len(rows), -1)

    items, step = matrix(questions).T, max(1, CELLS // len(questions))
    for at in range(0, len(users), step):
        part = users.slice(at, step)
        scores = matrix(part) @ items
        user, item = np.nonzero(highest(scores, ~named(part.field("solved"), questions.field("id")), k))
        yield pa.RecordBatch.from_pydict({
            "u": part.field("id").take(pa.array(user)), "q": questions.field("id").take(pa.array(item)), "alsScore": scores[user, item],
        })


def recommend_unsolved(fm: FactorModel, solved: DataFrame, k: int = 10) -> DataFrame:
    """Each rated user's k best questions they have not strictly solved.

    Factors meet in blocks, and solved questions are left out before the best are
    picked, so memory does not depend on how many questions a user has solved.
    """
    if fm.model is None:
        return recommend(fm, k)
    spark, folder = fm.users.sparkSession, new_run_dir(fm.users.sparkSession, "recommend_unsolved")
    u = fm.users.select(F.col("id").alias("userId"), F.col("idx").alias("u"))
    q = fm.questions.select(F.col("id").alias("questionId"), F.col("idx").alias("q"))
    done = solved.join(u, "userId").join(q, "questionId").groupBy(F.col("u").alias("id")).agg(F.collect_list("q").alias("solved"))
    users = packed(fm.model.userFactors.join(done, "id"), "id", BLOCK_ROWS, f"{folder}/users")
    questions = packed(fm.model.itemFactors, "id", BLOCK_ROWS, f"{folder}/questions")
    recs = each_pair(users, questions, partial(preference_block, k=k), "u int, q int, alsScore float")
    recs = recs.join(u, "u").join(q, "q").select("userId", "questionId", "alsScore")
    w = Window.partitionBy("userId").orderBy(F.col("alsScore").desc(), F.col("questionId").asc())
    return recs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")

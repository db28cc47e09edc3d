"""Text quality by the votes of the nearest labelled documents.

A document becomes a histogram of terms of two kinds: its words themselves, and how
they are written (case, attached marks, length) and whether they repeat the word
before. Weights by rarity and a singular value decomposition fitted on a bounded
sample turn histograms into short latent vectors, in which texts are close that use
words of the same company. Every document is compared with all labelled vectors by
exact cosine, in blocks, and its nearest neighbours' labels are averaged with weights
that grow with similarity.

Null, empty and wordless texts are compared by their zero vector, which leaves
the vote to the labels' overall share. With no labelled row, every score is one
(nothing is known against a text). Rows with repeated or null ids are scored
each; an empty table gives no rows.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.labelled import coded_words, held_out, training_sample
from practicelab.llm.tables import read, text_chunks
from practicelab.llm.worker_memory import remember
from practicelab.session import ship_package

#: Hashed terms for how words are written; those for the words themselves follow.
SURFACE_TERMS = 512
WORD_TERMS = 1 << 15
TERMS = SURFACE_TERMS + WORD_TERMS
WRITTEN = re.compile(r"([^\w\s]*)(.*?)([^\w\s]*)", re.DOTALL)


@lru_cache(1 << 16)
def surface_term(word: str) -> int:
    """The hashed term of how a word is written."""
    before, core, after = WRITTEN.fullmatch(word).groups()
    if not core:
        case = "none"
    elif core.isupper() and len(core) > 1:
        case = "upper"
    elif core.islower():
        case = "lower"
    else:
        case = "title" if core[:1].isupper() and core[1:].islower() or len(core) == 1 else "mixed"
    if any(c.isdigit() for c in core):
        case = "digits"
    long = len(core) > 20
    return crc32(f"{before[:3]} {case} {long} {after[:3]}".encode()) % (SURFACE_TERMS // 2)


@lru_cache(1 << 16)
def word_term(word: str) -> int:
    """The hashed term of a word itself, whatever its case and attached marks."""
    return SURFACE_TERMS + crc32((word.strip(string.punctuation).lower() or word).encode()) % WORD_TERMS


def forget_terms() -> None:
    surface_term.cache_clear()
    word_term.cache_clear()


@dataclass
class Histograms:
    """The filled cells of a matrix of texts by terms: the root of each term's share in a text."""

    texts: int
    text: np.ndarray
    term: np.ndarray
    root: np.ndarray

    def times(self, columns: np.ndarray) -> np.ndarray:
        """The matrix times one of terms by any columns."""
        return np.stack([np.bincount(self.text, self.root * c[self.term], self.texts) for c in np.ascontiguousarray(columns.T)], 1)

    def transposed_times(self, columns: np.ndarray) -> np.ndarray:
        """The transposed matrix times one of texts by any columns."""
        return np.stack([np.bincount(self.term, self.root * c[self.text], TERMS) for c in np.ascontiguousarray(columns.T)], 1)


def histograms(texts: pa.Array) -> Histograms:
    """Terms of all texts; of surface terms, words that repeat the one before count in the upper half."""
    words, codes, counts = coded_words(texts)
    surface = np.fromiter(map(surface_term, words), np.int64, len(words))[codes]
    again = np.concatenate([[False], codes[1:] == codes[:-1]])[: len(codes)]
    again[(np.cumsum(counts) - counts)[counts > 0]] = False
    row = np.repeat(np.arange(len(counts)), counts) * TERMS
    named = np.fromiter(map(word_term, words), np.int64, len(words))[codes]
    cells, n = np.unique(np.concatenate([row + surface + again * (SURFACE_TERMS // 2), row + named]), return_counts=True)
    text, term = np.divmod(cells, TERMS)
    return Histograms(len(counts), text, term, np.sqrt(n / counts[text]))


def leading_directions(matrix: Histograms, weights: np.ndarray, dimensions: int, rounds: int = 4) -> np.ndarray:
    """The first right singular vectors of the matrix with weighted terms, by subspace iteration from a fixed start."""
    found = np.random.default_rng(0).standard_normal((TERMS, dimensions + 8))
    for _ in range(rounds):
        left = np.linalg.qr(matrix.times(weights[:, None] * found))[0]
        found = np.linalg.qr(weights[:, None] * matrix.transposed_times(left))[0]
    turn = np.linalg.svd(matrix.times(weights[:, None] * found), full_matrices=False)[2]
    return found @ turn.T[:, :dimensions]


@dataclass
class QualityModel:
    """Latent directions of weighted terms, and the labelled vectors with their labels and weights."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int = 25

    def latent(self, matrix: Histograms) -> np.ndarray:
        vectors = matrix.times(self.directions)
        return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def score(self, texts: pa.Array, block: int = 256) -> np.ndarray:
        """Weighted share of good labels among each text's nearest neighbours."""
        if not len(self.labels):
            return np.ones(len(texts))
        vectors, out, k = self.latent(histograms(texts)), [], min(self.neighbours, len(self.labels))
        prior = np.average(self.labels, weights=self.weights)
        for i in range(0, len(vectors), block):
            cosine = vectors[i : i + block] @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(cosine, near, 1), 0.0) ** 8 * self.weights[near]
            out.append(((vote * self.labels[near]).sum(1) + 1e-3 * prior) / (vote.sum(1) + 1e-3))
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, dimensions: int = 64) -> QualityModel:
    """Weights by rarity, then the leading directions of the labelled histograms."""
    parts = [histograms(part) for part in text_chunks(texts, 1 << 20)]
    firsts = np.cumsum([0, *(p.texts for p in parts)])
    matrix = Histograms(
        len(texts),
        np.concatenate([np.zeros(0, np.int32), *((p.text + first).astype(np.int32) for p, first in zip(parts, firsts))]),
        np.concatenate([np.zeros(0, np.int32), *(p.term.astype(np.int32) for p in parts)]),
        np.concatenate([np.zeros(0, np.float32), *(p.root.astype(np.float32) for p in parts)]),
    )
    del parts  # as large as the matrix
    forget_terms()  # the driver, which fits, has no further use for them
    rarity = np.log((1 + matrix.texts) / (1 + np.bincount(matrix.term, minlength=TERMS))) + 0.2
    # Words are much rarer than ways to write them; both kinds get the same weight in total.
    energy = np.bincount(matrix.term, matrix.root**2, TERMS) * rarity**2
    for kind in (slice(0, SURFACE_TERMS), slice(SURFACE_TERMS, TERMS)):
        rarity[kind] /= np.sqrt(max(energy[kind].sum(), 1e-9) / max(matrix.texts, 1))
    directions = leading_directions(matrix, rarity, dimensions) if len(matrix.text) else np.zeros((TERMS, 1))
    model = QualityModel((rarity[:, None] * directions).astype(np.float32), np.zeros((0, directions.shape[1])), labels.astype(float), weights)
    model.vectors = model.latent(matrix)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of either kind."""
    rows = training_sample(docs.select("doc_id", "text"), labels, "quality", per_class).toArrow()
    return fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy(), rows.column("weight").to_numpy())


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[str], Column]:
    """A column function of a text column. The model it broadcasts is bounded by the labelled sample."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        remember("quality", forget_terms)
        parts = [shared.value.score(part) for part in text_chunks(texts, 4 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    ship_package(spark)
    docs = read(spark, root, "documents", "doc_id", "text")
    model = learn_quality(docs, read(spark, root, "labels", "doc_id", "quality"))
    scored = docs.select("doc_id", quality_score(spark, model)("text").alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

"""Toxic documents and the spans that make them so, by a linear-chain conditional random field.

Labels come per document, so training first labels tokens: words and word
beginnings that many toxic documents share and hardly any other. The field then
learns from those sequences how words, their beginnings and their neighbours
signal a toxic token. Forward and backward passes give each token's marginal
probability; a document's score is a logistic function of how large a share of its
words is toxic, and tokens above one half are its offending spans. The share is what
tells long harmless texts, in which some word is mistaken, from toxic ones.

Null, empty and wordless texts score as documents without a toxic token. With
no labelled rows of both kinds, every score is the share of toxic labels (zero
if none). Rows with repeated or null ids are scored each; an empty table gives
no rows.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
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

#: Weights are shared by the features whose hash is equal.
FEATURES = 1 << 18
#: A word's features: all of it, and its beginnings of these lengths.
BEGINNINGS = (3, 4, 5, 6, 7)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Marginals below this are taken for noise.
TELLING = 0.2


@lru_cache(1 << 16)
def word_features(word: str) -> tuple[int, ...]:
    letters = word.strip(string.punctuation).lower()
    if not letters:
        return ()
    parts = [f"={letters}", *(letters[:n] for n in BEGINNINGS if len(letters) >= n)]
    return tuple(crc32(p.encode()) % FEATURES for p in parts)


def feature_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words in a row, and which word each belongs to."""
    found = [word_features(w) for w in words]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((f for fs in found for f in fs), np.int64, int(sizes.sum())), np.repeat(np.arange(len(words)), sizes)


def chain_blocks(counts: np.ndarray, cells: int = 1 << 21) -> Iterator[np.ndarray]:
    """Texts in blocks of similar length, longest first, of at most ``cells`` words by texts (one text at least)."""
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    while len(order):
        n = max(1, cells // int(counts[order[0]]))
        yield order[:n]
        order = order[n:]


@dataclass
class ToxicModel:
    """Emission weights by feature, transition weights (from, to), and the document's logistic function."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = -4.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    level: float = -30.0

    def emissions(self, words: list[str]) -> np.ndarray:
        features, word = feature_table(words)
        return self.bias + np.bincount(word, self.weights[features], len(words))

    def messages(self, odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state; ``odds`` is words by texts, longest text first."""
        (a, b), (c, d) = np.exp(self.steps)
        active = np.searchsorted(-lengths, -np.arange(len(odds)), "left")  # texts longer than t words
        forward, backward = odds.copy(), np.ones_like(odds)
        for t in range(1, len(odds)):
            before = forward[t - 1, : active[t]]
            forward[t, : active[t]] *= (b + d * before) / (a + c * before)
        for t in range(len(odds) - 1, 0, -1):
            after = odds[t, : active[t]] * backward[t, : active[t]]
            backward[t - 1, : active[t]] = (c + d * after) / (a + b * after)
        return forward, backward

    def marginals(self, emission: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of the toxic state for each word of each text."""
        out, starts = np.zeros(len(codes)), np.cumsum(counts) - counts
        word_odds = np.exp(np.clip(emission, -25, 25))
        for rows in chain_blocks(counts):
            at, inside = block_positions(starts[rows], counts[rows])
            odds = word_odds[codes[at]]
            forward, backward = self.messages(odds, counts[rows])
            product = (forward * backward)[inside]
            out[at[inside]] = product / (1 + product)
        return out

    def scores(self, marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = toxic_share(marginals, counts)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.level, -30, 30)))


def toxic_share(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log of the share of toxic words in each text, as if a tenth of one and a hundred harmless ones were added.

    Words that are hardly toxic count for nothing, however many there are.
    """
    upto = np.concatenate([[0], np.cumsum(np.where(marginals >= TELLING, marginals, 0))])
    ends = np.cumsum(counts)
    return np.log((0.1 + np.maximum(0, upto[ends] - upto[ends - counts])) / (100 + counts))


def block_positions(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions, words by texts, and which of them are inside their text."""
    t = np.arange(counts[0])[:, None]
    inside = t < counts
    return np.where(inside, starts + t, starts), inside


def token_labels(features: np.ndarray, word: np.ndarray, codes: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which distinct words signal a toxic document: one of their features is some 20 times as frequent there."""
    first = np.searchsorted(word, np.arange(codes.max() + 2))  # features are in the order of their words
    share, ends = np.zeros((2, FEATURES), np.int64), np.cumsum(counts)
    for end, n_words, is_toxic in zip(ends, counts, toxic):
        code = np.unique(codes[end - n_words : end])
        n = first[code + 1] - first[code]
        share[int(is_toxic), np.unique(features[np.arange(n.sum()) + np.repeat(first[code] - np.cumsum(n) + n, n)])] += 1
    odds = (share[1] / max(1, toxic.sum())) / ((share[0] + 0.5) / max(1, (~toxic).sum()))
    return np.bincount(word, ((odds > 20) & (share[1] >= 4))[features], codes.max() + 1) > 0


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, passes: int = 40) -> ToxicModel:
    """Learn from whole texts with document labels; Adam on the penalised log likelihood.

    Every third text is kept from the field, for the document's logistic function.
    """
    model, toxic = ToxicModel(), toxic.astype(bool)
    if toxic.all() or not toxic.any():
        model.level = 30.0 if len(toxic) and toxic.all() else -30.0
        return model
    kept = np.arange(len(toxic)) % 3 == 0
    whole, texts, document = texts, texts.filter(pa.array(~kept)), toxic
    toxic = toxic[~kept]
    words, codes, counts = coded_words(texts)
    features, word = feature_table(words)
    word_features.cache_clear()  # the driver, which fits, has no further use for it
    doc_toxic = np.repeat(toxic, counts)
    truth = token_labels(features, word, codes, counts, toxic)[codes] & doc_toxic
    starts = np.cumsum(counts) - counts
    blocks = [(counts[r], *block_positions(starts[r], counts[r])) for r in chain_blocks(counts, 1 << 18)]
    mean, square = np.zeros(FEATURES + 5), np.zeros(FEATURES + 5)
    for k in range(1, passes + 1):
        word_odds = np.exp(np.clip(model.bias + np.bincount(word, model.weights[features], len(words)), -25, 25))
        surplus, step = np.zeros(len(words)), np.zeros((2, 2))
        scale = np.exp(model.steps)
        for lengths, at, inside in blocks:
            odds = word_odds[codes[at]]
            forward, backward = model.messages(odds, lengths)
            p = forward * backward
            p /= 1 + p
            y = truth[at]
            surplus += np.bincount(codes[at][inside], (y - p)[inside], len(words))
            both = inside[1:]
            joint = np.stack([np.ones_like(forward[1:]), odds[1:] * backward[1:], forward[:-1], forward[:-1] * odds[1:] * backward[1:]])
            joint *= scale.reshape(4, 1, 1)
            joint /= joint.sum(0)
            pair = 2 * y[:-1] + y[1:]
            step += (np.bincount(pair[both], minlength=4) - (joint * both).sum((1, 2))).reshape(2, 2)
        slope = np.concatenate([np.bincount(features, surplus[word], FEATURES) - 0.5 * model.weights, [surplus.sum()], step.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.3 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-3)
        model.weights += move[:FEATURES].astype(np.float32)
        model.bias += move[FEATURES]
        model.steps += move[FEATURES + 1 :].reshape(2, 2)
    words, codes, counts = coded_words(whole.filter(pa.array(kept)))
    x, toxic, weight = toxic_share(model.marginals(model.emissions(words), codes, counts), counts), document[kept], weight[kept]
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):  # Newton's steps for the document's logistic function
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T @ (design * (weight * (p * (1 - p) + 1e-6))[:, None]) + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(curve, design.T @ (weight * (toxic - p)) - 0.1 * beta)
    model.slope, model.level = float(beta[0]), float(beta[1])
    return model


def toxic_spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the runs of toxic words."""
    spans: list[dict[str, int]] = []
    lead = 1 if text[:1].isspace() and text[0] in " \t\n\r\x0b\x0c" else 0  # splitting puts an empty word first
    for k, m in enumerate(WORD.finditer(text), lead):
        if toxic[k]:
            if k and toxic[k - 1] and spans:
                spans[-1]["end"] = m.end()
            else:
                spans.append({"start": m.start(), "end": m.end()})
    return spans


def toxicity(spark: SparkSession, model: ToxicModel) -> Callable[[str], Column]:
    """A column function of a text column: a struct of its ``score`` and its toxic ``spans`` (character ranges)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start:int,end:int>>")
    def assess(texts: pa.Array) -> pa.Array:
        remember("toxicity", word_features.cache_clear)
        fitted: ToxicModel = shared.value
        scores, spans = [np.zeros(0)], []
        for part in text_chunks(texts, 4 << 20):
            words, codes, counts = coded_words(part)
            marginals = fitted.marginals(fitted.emissions(words), codes, counts)
            toxic, ends, found = marginals > 0.5, np.cumsum(counts), [[] for _ in counts]
            for i in np.unique(np.searchsorted(ends, np.flatnonzero(toxic), "right")):
                found[i] = toxic_spans(part[int(i)].as_py(), toxic[ends[i] - counts[i] : ends[i]])
            scores.append(fitted.scores(marginals, counts))
            spans += found
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind)], ["score", "spans"])

    return assess


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicModel:
    """Fit on at most ``per_class`` toxic and as many other labelled documents."""
    rows = training_sample(docs.select("doc_id", "text"), labels, "toxic", per_class).toArrow()
    return fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy(), rows.column("weight").to_numpy())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    ship_package(spark)
    docs = read(spark, root, "documents", "doc_id", "text")
    model = learn_toxicity(docs, read(spark, root, "labels", "doc_id", "toxic"))
    scored = docs.select("doc_id", toxicity(spark, model)("text").alias("found")).select("doc_id", "found.*")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )

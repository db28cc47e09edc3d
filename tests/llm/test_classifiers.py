"""Held-out accuracy of the text classifiers, odd rows, and the pipeline's laws."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from practicelab.llm import quality, toxicity
from tests.llm.rows import documents, odd_documents, sentence


def held_out_rows(spark, root, scored, label):
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    return [(r.score, r.predicted, r.label) for r in scored.where("held_out").join(labels, "doc_id").where("label is not null").collect()]


@pytest.mark.parametrize("query, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_dir, query, label):
    root = os.path.join(data_dir, "sf0.1")
    rows = held_out_rows(spark, root, query(spark, root), label)
    good, bad = [s for s, _, y in rows if y == 1], [s for s, _, y in rows if y == 0]
    area = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    right = sum(p == y for _, p, y in rows) / len(rows)
    assert area > 0.9 and right > 0.95


def test_quality_tells_texts_apart_by_their_words(spark):
    """Made-up prose and made-up keyword lists, all in plain lower-case words, so that only the words differ."""
    draw = random.Random(5)
    prose = "the river was quiet and we walked along it until evening came over old hills".split()
    keywords = "cheap watches discount pills casino bonus loans buy online best price free shipping deals".split()
    docs = documents(spark, [(i, " ".join(draw.sample(prose if i % 2 else keywords, 10))) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = docs.where("doc_id >= 100").select("doc_id", quality.quality_score(spark, quality.learn_quality(docs, labels))("text").alias("s")).collect()
    assert len(scores) == 100 and all(r.s > 0.9 if r.doc_id % 2 else r.s < 0.1 for r in scores)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark)
    unlabelled = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = docs.select(quality.quality_score(spark, quality.learn_quality(docs, unlabelled))("text").alias("s")).collect()
    harmless = docs.select(toxicity.toxicity(spark, toxicity.learn_toxicity(docs, unlabelled))("text")["score"].alias("s")).collect()
    assert [r.s for r in good] == [1.0] * len(odd_documents())
    assert all(r.s < 1e-9 for r in harmless)


def test_pipeline_packs_only_what_each_stage_kept(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, root)
        assert after.columns == docs.columns, name
        after = after.checkpoint()
        assert after.join(kept, "doc_id", "left_anti").count() == 0 and after.count() > 0.5 * kept.count(), name
        kept = after
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").collect()}


def made_up_talk(n, toxic, seed):
    """Made-up words, one in twenty of them an insult if toxic."""
    draw, insults = random.Random(seed), ["fool", "scum", "loser"]
    return " ".join(draw.choice(insults) if toxic and (k == 0 or draw.random() < 0.05) else "".join(draw.choices("abcdeghiknprstuvw", k=6)) for k in range(n))


@pytest.fixture(scope="module")
def toxic_model():
    texts = [made_up_talk(random.Random(k).randrange(20, 200), k % 2, k) for k in range(400)]
    return toxicity.fit(pa.array(texts), np.arange(400) % 2, np.ones(400))


def test_scores_do_not_grow_with_length(spark, toxic_model):
    texts = [made_up_talk(n, toxic, 1000 + n + toxic) for toxic in (0, 1) for n in (30, 300, 10_000)] + [made_up_talk(12_000, 0, 7) + " scum"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k long, text string")
    found = {r.k: r.t for r in rows.select("k", toxicity.toxicity(spark, toxic_model)("text").alias("t")).collect()}
    assert all(found[k].score < 0.2 for k in (0, 1, 2, 6)) and all(found[k].score > 0.8 for k in (3, 4, 5))
    assert [texts[6][s.start : s.end] for s in found[6].spans] == ["scum"]
    assert {w for s in found[4].spans for w in texts[4][s.start : s.end].split()} == {"fool", "scum", "loser"} & set(texts[4].split())


def test_fitted_models_take_odd_rows(spark, toxic_model):
    good = quality.fit(pa.array([made_up_talk(50, k % 2, k) for k in range(40)]), np.arange(40) % 2, np.ones(40))
    docs = documents(spark)
    rows = docs.select(toxicity.toxicity(spark, toxic_model)("text")["score"].alias("t"), quality.quality_score(spark, good)("text").alias("q")).collect()
    assert len(rows) == len(odd_documents()) and all(0 <= r.t < 0.5 and 0 <= r.q <= 1 for r in rows)
    assert docs.limit(0).select(toxicity.toxicity(spark, toxic_model)("text")).count() == 0


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(3)
    model = toxicity.ToxicModel(steps=draw.normal(size=(2, 2)))
    emission, codes, counts = draw.normal(size=5), draw.integers(0, 5, 12), np.array([4, 0, 7, 1])
    want, at = [], 0
    for n in counts:
        own, total, toxic = emission[codes[at : at + n]], 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=int(n)):
            weight = np.exp(sum(e * y for e, y in zip(own, labels)) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:])))
            total, toxic = total + weight, toxic + weight * np.array(labels)
        want, at = [*want, *(toxic / total)], at + n
    assert np.allclose(model.marginals(emission, codes, counts), want)


def test_votes_equal_all_cosines():
    texts, labels = [made_up_talk(40, k % 2, k) for k in range(60)], np.arange(60) % 2
    model = quality.fit(pa.array(texts), labels, np.ones(60))
    asked = pa.array([made_up_talk(30, k % 2, 100 + k) for k in range(20)])
    vectors, want = model.latent(quality.histograms(asked)), []
    for v in vectors:
        near = sorted(((float(v @ u), int(y)) for u, y in zip(model.vectors, labels)), reverse=True)[: model.neighbours]
        votes = [max(c, 0) ** 8 for c, _ in near]
        want.append((sum(v * y for v, (_, y) in zip(votes, near)) + 0.5e-3) / (sum(votes) + 1e-3))
    assert np.allclose(model.score(asked, block=7), want, atol=1e-4)


def test_documents_that_share_an_id_are_kept_each(spark):
    rows = [(1, sentence(1, 300)), (1, sentence(2, 300)), (1, sentence(1, 300)), (None, sentence(3, 300)), (None, sentence(3, 300)), (2, None), (3, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "range"]
    got = sorted((str(r.doc_id), r.text or "") for r in kept.collect())
    assert [t for _, t in got if t] == [sentence(1, 300), sentence(2, 300), sentence(3, 300)] and len(got) == 4

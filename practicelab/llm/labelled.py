"""What the text classifiers share: word codes, the held-out fifth of the labels, bounded training samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and the number of words of each text. Null is empty."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64), counts


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text, label, weight`` of at most ``per_class`` documents with each label, drawn by a hash of the id.

    ``weight`` restores the labels' shares among all learnable rows. Rows with a
    null id or label are left out; of an id's repeated labels the largest counts.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = None
    for value, n in sorted(share.items()):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.withColumn("weight", F.lit(n / min(n, per_class)))
        drawn = part if drawn is None else drawn.unionByName(part)
    if drawn is None:
        drawn = known.withColumn("weight", F.lit(1.0))
    # At most 2 * per_class rows of an id and two numbers are broadcast.
    return docs.join(F.broadcast(drawn), "doc_id").select("text", "label", "weight")

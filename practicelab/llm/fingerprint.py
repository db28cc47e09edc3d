"""Document fingerprints by consistent weighted sampling, whose likeness estimates weighted Jaccard similarity.

A text's terms are its runs of five words, weighted by how often they occur. As
weights are counts, a term of weight ``w`` stands for its occurrences 1 to ``w``, and
each of the fingerprint's samples is the occurrence with the lowest rank. Every
occurrence of every term has a rank in every sample, drawn from its hash alone, so
two texts keep the same one with a probability equal to their generalised Jaccard
similarity (the sum of smaller weights over the sum of larger ones), and the share
of equal samples estimates it.

Ranks are drawn in two rounds. In the first, each occurrence is in the running for
one sample. Its ranks in all the others are behind those of the first round, so they
are only worked out for samples that the first round left without any occurrence.

Everything is column expressions: no Python runs on the executors.

Null texts are empty; texts without words have an empty fingerprint, which is like
no other but an empty one; texts of fewer than five words are one term. Rows with
repeated or null ids get a fingerprint each; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practicelab.llm.tables import read

#: Samples of a fingerprint: two to the power of SAMPLE_NUMBER_BITS.
SAMPLES = 128
SAMPLE_NUMBER_BITS = 7
#: Bits that tell what a sample kept.
KEPT_BITS = 24
WORDS = 5


def occurrences(terms: Column) -> Column:
    """A hash for each value of a sorted array of hashes: the first of equal ones stays, the others are numbered."""
    starts = F.filter(F.sequence(F.lit(0), F.size(terms) - 1), lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(terms)))
    counted = F.arrays_zip(starts.alias("at"), ends.alias("end"))
    counted = F.transform(counted, lambda x: F.struct(F.get(terms, x["at"]).alias("term"), (x["end"] - x["at"]).alias("weight")))
    numbered = F.transform(counted, lambda x: F.transform(F.sequence(F.lit(1), x["weight"]), lambda n: F.when(n == 1, x["term"]).otherwise(F.xxhash64(x["term"], n))))
    return F.sort_array(F.flatten(numbered))


def sample_number(hashed: Column) -> Column:
    """The sample for which an occurrence is in the running in the first round: its hash's highest bits."""
    return F.shiftrightunsigned(hashed, 64 - SAMPLE_NUMBER_BITS).cast("int")


def sample(number: Column, kept: Column) -> Column:
    """A sample as an int: its number, then the lowest bits of the hash it kept."""
    return F.shiftleft(number, KEPT_BITS) + kept.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)).cast("int")


def with_signature(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: an array of one int for each sample, in order.

    Each step is a column of its own, so that none is worked out again for every element of the next.
    """
    none, h, terms, drawn = F.array().cast("array<bigint>"), F.col("_words"), F.col("_terms"), F.col("_drawn")
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")
    runs = F.transform(F.sequence(F.lit(0), F.size(h) - WORDS), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)]))
    runs = F.when(F.size(h) >= WORDS, runs).when(F.get(h, F.lit(0)) != F.xxhash64(F.lit("")), F.array(F.xxhash64(h))).otherwise(none)
    once = F.size(F.array_distinct(terms)) == F.size(terms)
    # Sorted hashes of one sample number are neighbours, the lowest rank first.
    first = F.filter(drawn, lambda x, i: F.coalesce(sample_number(x) != sample_number(F.get(drawn, i - 1)), F.lit(True)))
    numbers = F.array(*map(F.lit, range(SAMPLES)))
    left = F.when(F.size(drawn) == 0, F.array().cast("array<int>")).otherwise(F.array_except(numbers, F.transform("_first", sample_number)))
    second = F.transform("_left", lambda n: sample(n, F.array_min(F.transform(drawn, lambda x: F.xxhash64(x, n)))))
    signature = F.sort_array(F.concat(F.transform("_first", lambda x: sample(sample_number(x), x)), second))
    docs = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w))).withColumn("_terms", F.sort_array(runs))
    docs = docs.withColumn("_drawn", F.when(once, terms).otherwise(occurrences(terms)))
    docs = docs.withColumn("_first", first).withColumn("_left", left).withColumn(name, signature)
    return docs.drop("_words", "_terms", "_drawn", "_first", "_left")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; 1 for two empty signatures."""
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.lit(SAMPLES))


def as_text(signature: Column) -> Column:
    """Eight hex digits for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def in_ranges(docs: DataFrame) -> DataFrame:
    """Add ``range``, of ids, and a ``copy`` of each range's first row at the end of the range before it.

    The lowest range gets the highest one's first row. Null ids come last.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    upto = F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b <= F.col("doc_id")) if bounds else F.array()
    placed = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(upto)))
    # One row for each range goes to the driver and is broadcast.
    heads = sorted(placed.groupBy("range").agg(F.max("doc_id")).collect(), reverse=True)
    before = [(head, heads[k - 1][0]) for k, (_, head) in enumerate(heads) if head is not None]
    moved = F.broadcast(spark.createDataFrame(before, "doc_id long, range int"))
    copies = docs.join(moved, "doc_id").select(*docs.columns, "range", F.lit(True).alias("copy"))
    return placed.withColumn("copy", F.lit(False)).unionByName(copies)


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``doc_id`` to rows of :func:`in_ranges`.

    The last row's next is the first. Rows of one id are ordered by the first of ``columns``.
    """
    order = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last("doc_id"), columns[0])
    rows = rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return rows.where(~F.col("copy")).drop("copy", "range")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``signature`` of a ``text`` column; null texts become empty."""
    return with_signature(docs.withColumn("text", F.coalesce("text", F.lit(""))), "text", "signature")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one, for every row of ``doc_id, text``.

    The edit replaces the last third of a text's characters by as many from the
    start of the next document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = with_next(fingerprints(in_ranges(docs)), ["text", "signature"]).withColumn("n_chars", F.char_length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third)
    rows = rows.withColumn("edited", F.concat(kept, F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third)))
    rows = with_signature(rows, "edited", "edited_signature")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.coalesce("next_signature", F.array().cast("array<int>"))).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited copy and to the next document."""
    return compare_with_edits(read(spark, root, "documents", "doc_id", "text"))

"""Near-duplicate groups by SimHash, compared as bit slices.

A text's 64-bit fingerprint has a bit set where over half its word shingles'
hashes have it. Fingerprints within ``radius`` differing bits are linked, and
linked ones form groups.

Of ``radius + 2`` blocks of bits, two fingerprints in reach of each other share
at least two, so only those with equal bits in some pair of blocks are compared.
Within such a bucket, fingerprints are stored as bit planes: one 64-bit word
holds the same bit of 64 of them. Distances of 64 fingerprints are counted at a
time by carry-save addition of differing bits, and a word is dropped as soon as
all 64 are out of reach. A bucket passes on one link per fingerprint, to the
smallest of its group there, never all pairs.

Null and blank texts have fingerprint zero and are linked like any other; equal
texts are one fingerprint and cost nothing more; rows with a null id take part,
and a group of such rows alone has a null id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.components import connected_components
from practicelab.llm.tables import read
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

#: Buckets with more fingerprints than this are divided by further bits before they are compared.
LARGE_BUCKET = 2048
BITS = 64


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bit-wise majority of the hashes of all word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    begins = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    width = min(shingle, len(words))
    grams = map(line.__getitem__, map(slice, begins, (e - 1 for e in begins[width:])))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` of every row of ``doc_id, text``; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in b.column("text")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "bits": bits.view(np.int64)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``b`` holds bit ``b`` of 64 values a word."""
    padded = np.concatenate([values, np.zeros(-len(values) % 64, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def pairs_in_reach(values: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i < j < ends[i]`` of values that differ in at most ``radius`` bits, in portions."""
    planes, rows, full = bit_planes(values), np.arange(len(values)), np.uint64(2**64 - 1)
    counters = max(1, radius.bit_length())
    preset = (1 << counters) - 1 - radius  # so that the count runs over just beyond the radius
    ahead = 0
    while len(rows := rows[rows // 64 + ahead <= (ends[rows] - 1) // 64]):
        for at in range(0, len(rows), 1 << 15):
            i = rows[at : at + (1 << 15)]
            word = i // 64 + ahead
            own = values[i]
            count = [np.full(len(i), full if preset >> k & 1 else 0, np.uint64) for k in range(counters)]
            beyond = np.zeros(len(i), np.uint64)
            for b in range(BITS):
                carry = planes[b][word] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))
                for k in range(counters):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                beyond |= carry
                if b % 8 == 7 and (gone := beyond == full).sum() > len(i) // 4:
                    i, word, own, beyond, *count = (x[~gone] for x in (i, word, own, beyond, *count))
            first = np.clip(i + 1 - word * 64, 0, 64)
            last = np.clip(ends[i] - word * 64, 0, 64)
            near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
            lane = np.arange(64)
            row, lane = np.nonzero(near & (lane >= first[:, None]) & (lane < last[:, None]))
            if len(row):
                yield i[row], word[row] * 64 + lane
        ahead += 1


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the trees of ``i`` and ``j``; each node of ``root`` points at its tree's smallest node."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := root[root], root):
            root[:] = further


def bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints in reach of each other within each ``bucket``."""

    def compare(bucket: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        ends = np.repeat(np.append(begins[1:], len(bits)), np.diff(np.append(begins, len(bits))))
        root = np.arange(len(bits))
        for i, j in pairs_in_reach(bits.view(np.uint64), ends, radius):
            merge(root, i, j)
        linked = root != np.arange(len(bits))
        return pa.RecordBatch.from_pydict({"a": bits[linked], "b": bits[root[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            held.append((batch.column("bucket").to_numpy(), batch.column("bits").to_numpy()))
            if sum(len(b) for b, _ in held) >= 1 << 17 and held[-1][0][-1] != held[-1][0][0]:
                bucket, bits = (np.concatenate(x) for x in zip(*held))
                whole = int(np.flatnonzero(bucket != bucket[-1])[-1]) + 1  # the last bucket may go on
                yield compare(bucket[:whole], bits[:whole])
                held = [(bucket[whole:], bits[whole:])]
        bucket, bits = (np.concatenate(x) for x in zip(*held))
        if len(bits):
            yield compare(bucket, bits)

    return buckets.repartition("bucket").sortWithinPartitions("bucket", "bits").mapInArrow(run, "a long, b long")


def bit_blocks(bits: list[int], n: int) -> list[list[int]]:
    return [list(map(int, part)) for part in np.array_split(bits, n)]


def signed_mask(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprint_links(distinct: DataFrame, radius: int, folder: str) -> DataFrame:
    """Links ``a, b`` under which distinct ``bits`` within ``radius`` of each other are connected."""
    blocks = bit_blocks(list(range(BITS)), radius + 2)
    chosen = [sorted(a + b) for a, b in combinations(blocks, 2)]
    table = F.explode(F.array([F.struct(F.lit(k).alias("k"), F.col("bits").bitwiseAND(F.lit(signed_mask(m))).alias("part")) for k, m in enumerate(chosen)]))
    keyed = distinct.select("bits", table.alias("key")).select("bits", "key.k", F.xxhash64("key.k", "key.part").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, "bucket")
    shared = distinct.sparkSession.read.parquet(write_table(shared, f"{folder}/buckets"))
    # In a large bucket, one more of radius + 1 blocks of the other bits must be equal too.
    finer = []
    for m in chosen:
        rest = bit_blocks([b for b in range(BITS) if b not in m], radius + 1)
        finer.append(F.array([F.xxhash64("bucket", F.lit(j), F.col("bits").bitwiseAND(F.lit(signed_mask(r)))) for j, r in enumerate(rest)]))
    by_table = F.element_at(F.array(finer), F.col("k") + 1)
    large = shared.where(F.col("n") > LARGE_BUCKET).select("bits", F.explode(by_table).alias("bucket"))
    small = shared.where(F.col("n") <= LARGE_BUCKET).select("bits", "bucket")
    return bucket_links(small.unionByName(large), radius)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group ``doc_id, text`` rows; returns ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id in the group, ``fingerprint`` 16 hex digits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "simhash")
    prints = spark.read.parquet(write_table(fingerprints(docs, shingle), f"{run}/fingerprints"))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = spark.read.parquet(write_table(near_fingerprint_links(distinct.select("bits"), radius, run), f"{run}/links"))
    roots = connected_components(links, run)
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    grouped = grouped.select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_bits = grouped.join(names, "root").select("bits", "component_id")
    return prints.join(of_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(read(spark, root, "documents", "doc_id", "text"), shingle=3, radius=3)

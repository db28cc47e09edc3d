"""Exact top-k inner-product search over a bit-sliced index.

Components are quantised to whole numbers. A block of rows is indexed as bit
slices: one bitmap holds the same bit of the same component of all its rows. A
query's score is a sum of components times whole weights, so the scores of all
rows come from adding slices, shifted by the weights' bits, with bitmap
arithmetic. Only the upper slices are added; what the lower ones can still add
is bounded. The k-th best sum is read off from the most significant slice
downward, rows that can still reach it stay, and their scores are worked out
exactly.

Rows with a null id, a null vector, or a null or non-finite component take no
part. Vectors of different lengths count as filled up with zeros. Rows that share
an id are candidates each, but never for a query of that id; of queries that
share an id, the vector that sorts first is asked. An empty table gives no rows.
Scores are exact while they fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practicelab.llm.tables import read
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

#: Queries broadcast at a time; more are searched in further passes.
QUERIES_PER_PASS = 20_000
#: Rows indexed at a time.
BLOCK_ROWS = 1 << 16
#: Slices kept of each component; lower bits count only in exact scores.
UPPER_SLICES = 6


def quantised(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal ``width``; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def add_slices(columns: dict[int, np.ndarray], words: int) -> np.ndarray:
    """Bit slices of the sum of slices; ``columns`` has those of value 2**c under ``c``.

    Three slices of one value become their parity and a carry of twice the value,
    until one slice of each value is left.
    """
    sums, c, last = [], 0, max(columns, default=-1)
    while c <= last and c < 63:
        rows = columns.pop(c, np.zeros((0, words), np.uint64))
        carries = []
        while len(rows) > 1:
            n = len(rows) // 3
            if n:
                x, y, z = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
                half = x ^ y
                carries.append((x & y) | (half & z))
                rows = np.concatenate([half ^ z, rows[3 * n :]])
            else:
                carries.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        sums.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        if carries:
            columns[c + 1] = np.concatenate([*carries, columns.get(c + 1, np.zeros((0, words), np.uint64))])
            last = max(last, c + 1)
        c += 1
    return np.array(sums or [np.zeros(words, np.uint64)])


def kth_largest(slices: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th largest value among the set ``rows``, from the most significant slice downward."""
    value, above = 0, 0
    for c in range(len(slices) - 1, -1, -1):
        ones = rows & slices[c]
        n = int(np.bitwise_count(ones).sum())
        if above + n >= k:
            rows, value = ones, value | 1 << c
        else:
            rows, above = rows & ~slices[c], above + n
    return value


def at_least(slices: np.ndarray, rows: np.ndarray, least: int) -> np.ndarray:
    """Those of the set ``rows`` whose value is ``least`` or more."""
    if least <= 0:
        return rows
    more, equal = np.zeros_like(rows), rows.copy()
    for c in range(max(len(slices), least.bit_length()) - 1, -1, -1):
        bits = slices[c] if c < len(slices) else np.zeros_like(rows)
        if least >> c & 1:
            equal &= bits
        else:
            more |= equal & bits
            equal &= ~bits
    return more | equal


class SlicedBlock:
    """The bit-sliced index of a block of rows."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        shifted = (values - values.min(0)).astype(np.uint64)  # from zero up, for each component
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        self.lower = max(0, self.bits - UPPER_SLICES)
        padded = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), np.uint64)
        padded[: len(ids)] = shifted
        self.words = len(padded) // 64
        self.rows = np.packbits(np.arange(len(padded)) < len(ids), bitorder="little").view(np.uint64)
        columns = np.ascontiguousarray(padded.T)
        #: component, slice, word
        self.slices = np.stack(
            [
                np.packbits((columns >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1, bitorder="little").view(np.uint64)
                for b in range(self.lower, self.bits)
            ],
            axis=1,
        )

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the rows that can be among the best ``k``, the query's own left out."""
        rows = self.rows
        own = np.flatnonzero(self.ids == query_id)
        if len(own):
            rows = rows.copy()
            np.bitwise_and.at(rows, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        if len(self.ids) - len(own) > k:
            # A negative weight counts the slices' complement, so that all terms of the sum are positive.
            weight, columns = np.abs(query).astype(np.uint64), {}
            flip = np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))
            for shift in range(int(weight.max(initial=0)).bit_length()):
                used = np.flatnonzero(weight >> np.uint64(shift) & np.uint64(1))
                for s in range(self.slices.shape[1]):
                    columns.setdefault(shift + s, []).append(self.slices[used, s] ^ flip[used, None])
            sums = add_slices({c: np.concatenate(parts) for c, parts in columns.items()}, self.words)
            # The bits left out add less than one unit of the lowest slice for each unit of weight.
            unknown = int(weight.sum()) if self.lower else 0
            rows = at_least(sums, rows, kth_largest(sums, rows, k) - unknown)
        found = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = self.values[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def search_pass(vectors: DataFrame, queries: pa.Table, k: int, path: str) -> str:
    """Write the best ``k`` rows for each of the given queries, which leave the driver and the executors after that."""
    width = max(queries.column("vector").combine_chunks().value_lengths().to_pylist(), default=0)
    asked = (queries.column("vec_id").to_numpy(), matrix(queries.column("vector").combine_chunks(), width))
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        found, (ids, weights) = table.column("vector").combine_chunks(), shared.value
        wide = max(weights.shape[1], found.value_lengths().to_numpy().max(initial=0))
        block = SlicedBlock(table.column("vec_id").to_numpy(), matrix(found, wide))
        for at in range(0, len(ids), 1000):
            results = [
                (q, *block.top(q, np.pad(w, (0, wide - len(w))), k)) for q, w in zip(ids[at : at + 1000], weights[at : at + 1000])
            ]
            columns = {
                "query_id": np.repeat([q for q, _, _ in results], [len(i) for _, i, _ in results]),
                "vec_id": np.concatenate([i for _, i, _ in results]),
                "score": np.concatenate([s for _, _, s in results]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield from search(held)
                held = []
        if held:
            yield from search(held)

    found = vectors.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    write_table(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), path)
    shared.destroy()
    return path


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product.

    Both have ``vec_id, vector``. Returns ``query_id, rank, vec_id, score``; ties go
    to the smaller id. Queries are searched in passes of bounded size, one after another.
    """
    ship_package(vectors.sparkSession)

    def ready(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("vector"), scale).alias("vector"))
        return rows.where("vec_id is not null and vector is not null")

    rows, asked = ready(vectors), ready(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    passes, folder = max(1, -(-asked.count() // QUERIES_PER_PASS)), new_run_dir(vectors.sparkSession, "vector_search")
    own_pass = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    paths = [search_pass(rows, asked.where(own_pass == p).toArrow(), k, f"{folder}/{p}") for p in range(passes)]
    return vectors.sparkSession.read.parquet(*paths).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth embedding among all others."""
    vectors = read(spark, root, "embeddings", "vec_id", "embedding").withColumnRenamed("embedding", "vector")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)

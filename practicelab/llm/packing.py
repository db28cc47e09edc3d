"""Packing documents into training sequences by best fit, planned on the histogram of lengths.

How full a sequence gets depends only on lengths, and there are at most
``capacity`` of those. So the best-fit plan is made over counts: the histogram
goes to the driver, and the plan says, for each length, which run of ranks takes
which run of sequences. Documents then take their slot by their rank within
their length. No document passes through the driver, and the plan's size depends
on the capacity alone.

Null texts are empty documents of one end id; repeated rows are packed each;
an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practicelab.llm.tables import read, text_slices
from practicelab.llm.word_encoder import default_model, encoder
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task int, local_rank long"
)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows ``length, first_rank, first_sequence, per_sequence, offset``:
    from ``first_rank`` on, items of that length go ``per_sequence`` at a time
    into consecutive sequences, beginning at ``offset``. Sequences with equal room
    are kept as runs, so each length splits at most one run and the plan stays
    within a few rows per length.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of (first sequence, number)
    rooms: list[int] = []
    plan, opened = [], 0

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            plan.append((length, rank, first, each, capacity - room))
            keep(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < n and left:  # fewer than fill one sequence
                keep(room - left * length, first + full, 1)
                full, rank, left = full + 1, rank + left, 0
            keep(room, first + full, n - full)
    return plan


def cut_documents(docs: DataFrame, model_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``doc_id, text`` and cut only what is longer than ``capacity``; one row per piece.

    ``task`` and ``local_rank`` number pieces of equal length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, starts = encoder(model_file).encode(part.column("text"), end_id)
                total = np.diff(starts)
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(total[doc] - start, capacity)
                data = memoryview(ids.astype("<u4").tobytes())
                begin = (starts[doc] + start) * 4
                sums = [zlib.crc32(data[b:e]) for b, e in zip(begin.tolist(), (begin + 4 * length).tolist())]
                order = np.argsort(length, kind="stable")
                _, run, n = np.unique(length[order], return_index=True, return_counts=True)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(run, n)
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                    "start": start, "length": length, "ids_crc32": pa.array(sums, pa.int64()),
                    "task": np.full(len(doc), task, np.int32), "local_rank": rank,
                }
                yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, model_file: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place every document of ``doc_id, text`` in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "packing")
    pieces = spark.read.parquet(write_table(cut_documents(docs, model_file, end_id, capacity), f"{run}/pieces"))
    by_task = spark.read.parquet(
        write_table(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), f"{run}/lengths")
    )
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(np.array(sorted(plan_best_fit(counts, capacity)), np.int64).reshape(-1, 5))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = plan.value
        length, rank = length.to_numpy(), rank.to_numpy()
        found = rows[np.searchsorted(rows[:, 0] << 48 | rows[:, 1], length << 48 | rank, "right") - 1]
        sequence, place = np.divmod(rank - found[:, 1], found[:, 3])
        return pd.DataFrame({"sequence_id": found[:, 2] + sequence, "offset": found[:, 4] + place * length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(ranks, ["length", "task"])
        .withColumn("slot", slot("length", F.col("before") + F.col("local_rank")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens, each document closed by id 0."""
    return pack(read(spark, root, "documents", "doc_id", "text"), default_model())

"""Dense 0-based numbering of a DataFrame in a global order, without a one-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order, checkpointed so
the partition layout is fixed, counted per partition (one number per
partition reaches the driver), and numbered as partition offset + position in
the partition. Encoding and decoding read the same checkpointed numbering, so
they always agree, also after an executor is lost.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practicelab.sources.publish import checkpoint_root


def dense_number(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``df`` plus an INT/BIGINT column ``name`` numbering rows 0, 1, ... in ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = sorted(
        (r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0, *accumulate(n for _, n in sizes)][:-1]
    offsets = spark.createDataFrame(
        [(pid, start) for (pid, _), start in zip(sizes, starts)], "_pid int, _start long"
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_start") + F.col("_local"))
        .drop("_pid", "_local", "_start")
    )

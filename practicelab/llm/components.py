"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practicelab.sources.publish import write_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every linked node but the roots; ``root`` is the smallest node it reaches.

    ``links`` has two long columns, ``a`` and ``b``. Two steps take turns until
    nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour it has. The links never grow in number, and
    a path of n nodes takes about log2(n) turns. Each turn is written to
    ``folder``, so it depends on no earlier one. Empty links give no rows.
    """
    spark = links.sparkSession
    edges, before, turn = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        edges = spark.read.parquet(write_table(edges, f"{folder}/turn-{turn}"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = now, turn + 1

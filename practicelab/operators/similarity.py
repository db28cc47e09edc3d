"""Pairs of sets that are nearly the same: an exact similarity join over an index of rare elements.

Two sets with a Jaccard similarity of at least ``num / den`` share one of their rarest
elements: if a set of n elements is ordered by rarity, one of its first n - ceil(n * num /
den) + 1 must be common to both. So only those are indexed, sets meet where they share one,
and pairs that their sizes or places rule out are dropped before any set is compared in full.

The index is keyed by group and element, so a large group is spread over as many keys as it
has rare elements. Equal sets are one set in it and are told apart again only in the result,
which has every pair that was asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practicelab.sources.publish import new_run_dir, write_table


def code_lines(code: Column) -> Column:
    """The distinct lines of a text without spaces, tabs and carriage returns around them; empty ones are left out."""
    lines = F.transform(F.split(code, "\n"), lambda x: F.btrim(x, F.lit(" \t\r")))
    return F.array_distinct(F.filter(lines, lambda x: x != ""))


def similar_sets(sets: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """``setA, setB, similarity`` of all pairs of ``setId, group, elements`` within a group that reach ``num / den``.

    Each pair comes once, the smaller id first. ``elements`` are distinct within a set.
    """
    spark, folder = sets.sparkSession, new_run_dir(sets.sparkSession, "similar_sets")
    each = sets.select("setId", "group", F.size("elements").alias("n"), F.explode("elements").alias("element"))
    # Elements that share a hash by chance only bring more pairs to the full comparison.
    each = each.withColumn("element", F.xxhash64("element"))
    counts = each.groupBy("group", "element").agg(F.count("*").alias("sets"))
    # An element that no other set has can't be shared, but it takes its place in the order.
    shared = counts.where("sets > 1")
    ranked = each.join(shared, ["group", "element"], "left").groupBy("setId", "group", "n").agg(
        F.array_sort(F.collect_list(F.when(F.col("sets").isNotNull(), F.struct("sets", "element")))).alias("common")
    )
    prefix = F.col("n") - F.ceil(F.col("n") * num / den) + 1
    lone = F.col("n") - F.size("common")
    kept = F.slice("common", F.lit(1), F.greatest(F.lit(0), prefix - lone).cast("int"))
    index = ranked.select("setId", "group", "n", lone.alias("lone"), F.posexplode(kept).alias("place", "entry"))
    index = index.select("setId", "group", "n", (F.col("n") - F.col("lone") - F.col("place")).alias("left"), "entry.element")
    index = spark.read.parquet(write_table(index, f"{folder}/index"))

    a, b = (index.select("group", "element", *[F.col(c).alias(c + side) for c in ("setId", "n", "left")]) for side in "AB")
    # Sharing s of n elements each means s * (num + den) >= num * (nA + nB); from a shared element on, no more than what is left can be shared.
    reach = F.least("leftA", "leftB") * (num + den) >= num * (F.col("nA") + F.col("nB"))
    alike = (F.col("nA") * den >= F.col("nB") * num) & (F.col("nB") * den >= F.col("nA") * num)
    met = a.join(b, ["group", "element"]).where((F.col("setIdA") < F.col("setIdB")) & alike)
    # Only at its first shared element is all of a pair's overlap still ahead.
    pairs = met.groupBy("setIdA", "setIdB").agg(F.max(reach).alias("reach")).where("reach").select("setIdA", "setIdB")
    whole = [sets.select(F.col("setId").alias(f"setId{side}"), F.col("elements").alias(f"elements{side}")) for side in "AB"]
    both = F.size(F.array_intersect("elementsA", "elementsB"))
    either = F.size("elementsA") + F.size("elementsB") - both
    found = pairs.join(whole[0], "setIdA").join(whole[1], "setIdB").select("setIdA", "setIdB", both.alias("both"), either.alias("either"))
    return found.where(F.col("both") * den >= F.col("either") * num).select(
        F.col("setIdA").alias("setA"), F.col("setIdB").alias("setB"), (F.col("both") / F.col("either")).alias("similarity")
    )


def copied_solutions(solutions: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """``idA, idB, questionId, similarity`` of solutions by different users whose lines are nearly the same.

    ``solutions`` have ``id, userId, questionId, language, code``. Only those to the same question in the
    same language are compared, by their distinct lines; solutions without lines pair with nothing.
    """
    spark, folder = solutions.sparkSession, new_run_dir(solutions.sparkSession, "copied_solutions")
    lined = solutions.select("id", "userId", F.struct("questionId", "language").alias("group"), F.array_sort(code_lines(F.col("code"))).alias("elements"))
    lined = lined.where((F.size("elements") > 0) & F.col("group.questionId").isNotNull() & F.col("group.language").isNotNull())
    lined = spark.read.parquet(write_table(lined, f"{folder}/lines"))
    # A set is named by the smallest id that has it.
    sets = lined.groupBy("group", "elements").agg(F.min("id").alias("setId"))
    sets = spark.read.parquet(write_table(sets, f"{folder}/sets"))
    members = lined.join(sets, ["group", "elements"]).select("setId", "id", "userId", F.col("group.questionId").alias("questionId"))
    members = spark.read.parquet(write_table(members, f"{folder}/members"))

    many = members.groupBy("setId").agg(F.count("*").alias("n")).where("n > 1")
    same = many.select(F.col("setId").alias("setA"), F.col("setId").alias("setB"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets, num, den).unionByName(same)
    a = members.select(F.col("setId").alias("setA"), F.col("id").alias("a"), F.col("userId").alias("userA"), "questionId")
    b = members.select(F.col("setId").alias("setB"), F.col("id").alias("b"), F.col("userId").alias("userB"))
    pairs = pairs.join(a, "setA").join(b, "setB").where("userA <> userB and (setA <> setB or a < b)")
    return pairs.select(F.least("a", "b").alias("idA"), F.greatest("a", "b").alias("idB"), "questionId", "similarity")

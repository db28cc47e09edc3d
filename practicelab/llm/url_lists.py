"""Captured URLs judged by the block lists of their day.

List entries carry the date from which they were listed or delisted. They become
intervals of validity, and a capture is matched with the entries that were active
when it was fetched, not with today's.

An entry's rule is a domain, which covers its subdomains, or a domain and the first
sections of a path (``example.com/ads/banner``). A capture looks up the few rules that
could cover it, so matching is an equality join. None is looked up that has more labels
or sections than any entry, so very long URLs need few as well.

Captures with a null or unreadable URL or a null time match nothing and stay, as do
repeated rows, each; entries with a null rule, list or date are left out, repeated
ones count once, and of entries that list and delist a rule at the same time, the
listing one wins. Empty tables give no rows, and no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[^/]*//[^/?#]*/([^/?#][^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``rule, list, valid_from, valid_until`` of ``rule, list, dated, listed``; open ones end in null."""
    known = entries.where("rule is not null and list is not null and dated is not null")
    known = known.groupBy(F.lower("rule").alias("rule"), "list", "dated").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    until = F.lead("dated").over(Window.partitionBy("rule", "list").orderBy("dated"))
    return known.withColumn("valid_until", until).where("listed").select("rule", "list", F.col("dated").alias("valid_from"), "valid_until")


def covering_rules(url: Column, most_labels: Column, most_sections: Column) -> Column:
    """All rules of at most so many labels and sections that would cover a URL.

    These are its host and the domains above it, alone and with the path's first sections, one to all.
    """
    labels = F.split(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - most_labels + 1)
    domains = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sections = F.split(F.rtrim(F.lower(F.regexp_extract(url, PATH, 1)), F.lit("/")), "/")
    last = F.least(F.size(sections), most_sections)
    paths = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(sections, F.lit(1), i), "/"))
    below = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, F.lit("/"), p))))
    return F.when((last < 1) | (F.get(sections, F.lit(0)) == ""), domains).otherwise(F.concat(domains, below))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to ``url, fetched_at`` and any other columns: ``lists`` that cover the capture, the closest ``rule``, and ``listed``.

    Columns of these names that the captures already have are replaced.
    """
    captures = captures.drop("lists", "rule", "listed")
    looked_up = captures.select("url", "fetched_at").distinct().where("url is not null and fetched_at is not null")
    labels = F.regexp_count(F.substring_index("rule", "/", 1), F.lit(r"\.")) + 1
    most = entries.agg(F.struct(F.max(labels).alias("labels"), F.max(F.regexp_count("rule", F.lit("/"))).alias("sections"))).scalar()
    looked_up = looked_up.withColumn("most", most).where("most.labels is not null")
    rules = covering_rules(F.col("url"), F.col("most.labels"), F.col("most.sections"))
    looked_up = looked_up.select("url", "fetched_at", F.explode(rules).alias("rule"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    found = looked_up.join(validity(entries), "rule").where(active)
    closest = F.max(F.struct(F.length("rule").alias("length"), "rule"))["rule"]
    found = found.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"), closest.alias("rule"))
    return captures.join(found, ["url", "fetched_at"], "left").select(
        *[captures[c] for c in captures.columns], F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "rule", F.col("rule").isNotNull().alias("listed")
    )

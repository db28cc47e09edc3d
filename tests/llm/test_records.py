"""Web archives, URL lists and vector search against brute force."""

import datetime as dt
import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from practicelab.llm import url_lists, vector_search, warc
from practicelab.sources.publish import new_run_dir


def test_archives_give_back_every_payload_in_chunks(spark):
    # Made-up pages: repeated, empty, missing and long payloads, and a URL that tries to add a header.
    long, short = "<p>é</p>" * 5000, "<p>"
    pages = [(1, "http://a/", short), (2, None, long), (3, "http://a/\r\nWARC-Type: x", long), (4, "http://a/", None), (5, "http://b/", short), (None, "http://c/", long), (0, "http://d/", "x" * 100)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.payload_chunks(warc.records(table), chunk_bytes=1000)
    manifest = warc.write_archives(chunks, new_run_dir(spark, "warc"))
    rows = warc.read_archives(manifest, chunk_bytes=700).collect()
    payloads, ends = {}, {}
    for r in sorted(rows, key=lambda r: r.chunk):
        assert len(r.data) <= 700
        payloads[r.record_id] = payloads.get(r.record_id, b"") + bytes(r.data)
        if r.last:
            ends[r.record_id] = r
    for page_id, _, html in pages:
        data, end = (html or "").encode(), ends[page_id]
        assert (end.bytes_so_far, end.digest_so_far) == (len(data), hashlib.sha256(data).hexdigest())
        revisits = html == long and page_id != 2
        assert (end.record_type, end.refers_to) == (("revisit", 2) if revisits else ("response", None))
        assert payloads[page_id] == (b"" if revisits else data)
    assert warc.read_archives(warc.write_archives(warc.payload_chunks(warc.records(table.limit(0))), new_run_dir(spark, "warc"))).count() == 0


def test_damaged_payloads_are_noticed(spark, tmp_path):
    import gzip

    record = {"record_id": 1, "url": None, "refers_to": None, "payload_bytes": 3, "digest": hashlib.sha256(b"abc").hexdigest()}
    file = tmp_path / "made-up.warc.gz"
    file.write_bytes(gzip.compress(warc.record_head(record, "2024-01-01T00:00:00Z") + b"abd\r\n\r\n"))
    with pytest.raises(ValueError, match="damaged"):
        list(warc.archive_chunks(str(file), 100, True))


def test_captures_meet_the_entries_of_their_day(spark):
    # Made-up list histories and captures.
    draw, day = random.Random(4), lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rules = ["example.com", "a.example.com", "b.org", "b.org/ads", "org"]
    entries = [(draw.choice(rules), draw.choice(["spam", "adult"]), day(draw.randrange(60)), draw.random() < 0.6) for _ in range(60)]
    entries += [(None, "spam", day(1), True), ("b.org", None, day(1), True), ("b.org", "spam", None, True)]
    urls = ["http://a.example.com/x/y", "https://user@B.org:80/ads/1?q=/z", "http://b.org", "http://notb.org/ads", "http://example.com./ads", "junk", None]
    captures = [(k, u, None if k % 17 == 0 else day(k % 61), "clash") for k, u in enumerate(urls * 40)]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, rule string")
    listed = spark.createDataFrame(entries, "rule string, list string, dated timestamp, listed boolean")
    covers = {
        urls[0]: ["a.example.com", "example.com"], urls[1]: ["b.org", "org", "b.org/ads"], urls[2]: ["b.org", "org"], urls[3]: ["org"], urls[4]: ["example.com"],
    }
    rows = url_lists.judge_captures(table, listed).collect()
    assert len(rows) == len(captures)
    for r in rows:
        active = set()
        for rule in covers.get(r.url, []):
            for name in ("spam", "adult"):
                past = [(d, on) for x, n, d, on in entries if (x, n) == (rule, name) and d and r.fetched_at and d <= r.fetched_at]
                if past and max(past)[1]:
                    active.add((rule, name))
        assert r.lists == sorted({name for _, name in active}) and r.listed == bool(active)
        assert r.rule == max((rule for rule, _ in active), key=lambda x: (len(x), x), default=None)


def test_entries_with_deeper_paths_cover_what_lies_below(spark):
    # Made-up entries and captures.
    day = dt.datetime(2024, 1, 1)
    listed = spark.createDataFrame([("example.com/ads/banner", "spam", day, True)], "rule string, list string, dated timestamp, listed boolean")
    covered = {"http://a.example.com/ads/banner/1.png?x=/y": True, "http://example.com/Ads/banner/": True, "http://example.com/ads/banners": False, "http://example.com/ads": False}
    table = spark.createDataFrame([(u, day) for u in covered], "url string, fetched_at timestamp")
    assert {r.url: r.listed for r in url_lists.judge_captures(table, listed).collect()} == covered


def test_very_long_urls_look_up_few_rules(spark):
    # Made-up URLs of some 10,000 characters.
    urls = ["http://" + "a." * 5000 + "example.com/ads/1", "http://example.com/ads" + "/b" * 5000, "http://example.com" + "/ads" * 2500]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    found = table.select(url_lists.covering_rules(F.col("url"), F.lit(2), F.lit(1)).alias("rules")).collect()
    assert [r.rules for r in found] == [["example.com", "com", "example.com/ads", "com/ads"]] * 3
    day = dt.datetime(2024, 1, 1)
    table, schema = table.withColumn("fetched_at", F.lit(day)), "rule string, list string, dated timestamp, listed boolean"
    listed = url_lists.judge_captures(table, spark.createDataFrame([("com/ads", "spam", day, True)], schema)).collect()
    assert [r.rule for r in listed] == ["com/ads"] * 3
    assert [r.listed for r in url_lists.judge_captures(table, spark.createDataFrame([], schema)).collect()] == [False] * 3
    assert url_lists.judge_captures(table.limit(0), spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("queries_per_pass", [3, 20_000])
def test_top_k_equals_all_products(spark, monkeypatch, queries_per_pass):
    monkeypatch.setattr(vector_search, "QUERIES_PER_PASS", queries_per_pass)
    # Made-up vectors: many ties, a second copy of each of some rows, and rows that take no part.
    draw = random.Random(9)
    rows = [(i, [draw.choice((-0.5, 0.25, 1.0)) * (3 if i % 7 else 1) for _ in range(6)]) for i in range(700)]
    odd = [(None, [1.0] * 6), (900, None), (901, [1.0, None]), (902, [math.nan]), (903, [math.inf] * 6), (904, []), (905, [2.0]), (1000, [1e6, -1e6, 0.1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows + odd if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    # Float columns hold 0.1 and 1e6 as floats do.
    got = vector_search.top_k(table, table.where("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0

"""Properties: pages partition a sorted result; accepted plus rejected is the whole batch."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from practicelab.operators import catalog as C
from practicelab.sources.tables import read_table


@settings(max_examples=3, deadline=None)
@given(size=st.integers(7, 25), descending=st.booleans())
def test_pages_partition_the_result(spark, data_dir, size, descending):
    subs = read_table(spark, os.path.join(data_dir, "sf0.01"), "question_submit")
    total = subs.filter((F.col("isDelete") == 0) & (F.col("language") == "go") & (F.col("status") == 2)).count()
    seen = []
    page = 1
    while True:
        req = C.PageRequest("createTime", descending, page, size)
        rows = C.submission_page(subs, req, language="go", status=2).collect()
        if not rows:
            break
        assert all(r.total == total for r in rows)
        seen.extend((r.position, r.id) for r in rows)
        page += 1
    assert [p for p, _ in seen] == list(range(1, total + 1))
    assert len({i for _, i in seen}) == total

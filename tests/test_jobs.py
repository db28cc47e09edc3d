"""Nightly jobs end to end: laws of the hybrid lists, read-back of what was published, versioned publishing."""

import os
from practicelab.plans import hybrid, recommend
from practicelab.plans.reference_sql import load
from practicelab.sources.publish import latest_version, publish, read_published

from .support import rows


def test_tag_lists_are_published_as_versions(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "tag_recommendations")
    first = recommend.run_tag_recommend_job(spark, root, target=target)["published"]
    second = recommend.run_tag_recommend_job(spark, root, target=target)["published"]
    assert latest_version(spark, target) == second != first
    assert sorted(map(tuple, read_published(spark, target).collect())) == sorted(
        map(tuple, spark.read.parquet(first).collect())
    )


def test_uncommitted_version_is_never_read(spark, tmp_path):
    target = str(tmp_path / "t")
    done = publish(spark.range(3), target)
    # A folder without the commit marker, as a stopped run would leave it.
    os.makedirs(f"{target}/v=999999999999999-broken")
    assert latest_version(spark, target) == done

"""Where jobs write: snapshots, side tables and published result tables.

Parquet has no in-place update, so every job writes a *new* location and never
touches its input. Published tables are versioned: each run writes
``<target>/v=<stamp>-<uuid>/`` and the version becomes visible only when Spark's
job commit writes its ``_SUCCESS`` marker, in one step. Readers take the newest
committed version, so a stopped or failed run leaves the previous table whole. Older
versions stay: how long to keep them is for the storage's own rules.

Scratch and output folders live under the shared folder the session names in
``spark.checkpoint.dir``; a folder of our own is made only when that is unset on
a local master (tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on the context as well."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(sc)
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="practicelab-")
        root = _LOCAL_ROOT[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{checkpoint_root(spark)}/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> str:
    """Write a DataFrame to a new location; refuses to overwrite."""
    df.write.mode("errorifexists").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def published_table(spark: SparkSession, name: str) -> str:
    """Where jobs publish a table unless told otherwise: one standing place for all runs."""
    return f"{checkpoint_root(spark)}/published/{name}"


def publish(df: DataFrame, target: str) -> str:
    """Replace the table at ``target`` by a new committed version; returns its path."""
    version = f"{target.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def latest_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed version of a published table, or None."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{name}/_SUCCESS")):
            return f"{target.rstrip('/')}/{name}"
    return None


def read_published(spark: SparkSession, target: str) -> DataFrame:
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table with the rows of ``df``.

    Spark writes through a JDBC transaction per partition, so a reader of the
    live database can observe a partial table while this runs; publish to a
    staging table and swap it in the database where that matters.
    """
    df.write.mode("overwrite").jdbc(url, table, properties=properties)


def write_outputs(
    spark: SparkSession, job: str, outputs: dict[str, DataFrame], run_dir: str | None = None
) -> dict[str, str]:
    """Write each named output of one job run into its run folder (fresh unless given); returns the paths."""
    run_dir = run_dir or new_run_dir(spark, job)
    return {name: write_table(df, f"{run_dir}/{name}") for name, df in outputs.items()}

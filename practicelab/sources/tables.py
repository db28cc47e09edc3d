"""Reading the platform tables, in batch or as streams.

``read_table`` scans one table with its declared schema. Parquet exports are
read from ``<root>/<table>.parquet``; a JDBC source reads the live database,
optionally split on a numeric column so the scan runs in parallel instead of
through one connection. Connection options always come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from practicelab.schemas import TABLES


@dataclass(frozen=True)
class JdbcSource:
    """Connection to the platform database.

    ``partition_column`` with ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` splits each scan into range queries run by separate tasks.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def accept_repeated_keys(spark: SparkSession) -> None:
    """JSON objects that repeat a key are valid; the last value counts. Spark takes them for malformed unless told."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, source: str | JdbcSource, table: str) -> DataFrame:
    """Full scan of one table with its declared schema.

    ``source`` is either the folder of a Parquet export or a :class:`JdbcSource`.
    Catalyst pushes later filters and column selections into either scan.
    """
    accept_repeated_keys(spark)
    schema = TABLES[table]
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url).option("dbtable", table)
        for k, v in source.properties.items():
            reader = reader.option(k, v)
        if source.partition_column:
            reader = (
                reader.option("partitionColumn", source.partition_column)
                .option("lowerBound", str(source.lower_bound))
                .option("upperBound", str(source.upper_bound))
                .option("numPartitions", str(source.num_partitions))
            )
        df = reader.load()
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(source, table))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table's files as a stream, in file order, with the declared schema.

    A table stored as a folder streams its files as they land; an export that
    keeps the table as one file streams that file from the export folder.
    """
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, table)
    if is_dir(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(df["isDelete"] == 0)

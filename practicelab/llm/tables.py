"""Input tables, run folders and files shared by the corpus operators."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<table>.parquet``; other columns are never read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select(*columns)


def tokenizer_file(name: str) -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_chunks(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a string array holding about ``max_bytes`` each (one text at least)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > max_bytes:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(texts):
        yield texts.slice(start)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in the slices that :func:`text_chunks` makes of its text column."""
    start = 0
    for texts in text_chunks(batch.column(column), max_bytes):
        yield batch.slice(start, len(texts))
        start += len(texts)


def create_file(uri: str):
    """Open a new file for writing at a local path or at any URI that Arrow's filesystems reach."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for random access at a local path or URI."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_files(uri: str, columns: list[str]) -> pa.Table:
    """The rows of the Parquet files in a folder at a local path or URI; none if there is no such folder."""
    store, path = fs.FileSystem.from_uri(uri)
    files = [f.path for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.path.endswith(".parquet")]
    tables = [pq.ParquetFile(store.open_input_file(f)).read(columns) for f in files]
    return pa.concat_tables(tables) if tables else pa.table({})

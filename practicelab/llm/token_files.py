"""Token ids as Arrow files of equal-length sequences, for training loaders that need random access.

Documents go to shards in ascending order of id. A shard is two Arrow files:

- ``tokens``: record batches of fixed-size lists, ``ids`` and ``mask`` (false
  where the last sequence is padded). Sequence ``i`` of a memory-mapped file is
  a slice of a buffer: nothing is parsed or copied.
- ``docs``: ``doc_id, start, n_tokens`` of each document in the shard's stream.

Only files named in the returned manifest count, so a task that is run again
after a lost executor leaves at most an unused file behind.

Null texts are empty documents holding the end id alone; rows with the same or
a null id are kept, each as a document of its own; an empty table gives an
empty manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.tables import create_file, open_file, read, text_slices
from practicelab.llm.word_encoder import default_model, encoder
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

MANIFEST = "first_doc long, tokens_file string, docs_file string, n_docs long, n_tokens long"
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches of ``batch_rows``."""

    def __init__(self, uri: str, length: int, vocab_size: int, batch_rows: int = 256):
        self.length, self.batch = length, length * batch_rows
        self.kind = pa.uint16() if vocab_size <= 1 << 16 else pa.uint32()
        lists = [("ids", pa.list_(self.kind, length)), ("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(lists)
        self.sink = create_file(uri)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.rest = np.zeros(0, np.uint32)

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // self.batch * self.batch
        for i in range(0, whole, self.batch):
            self._batch(ids[i : i + self.batch])
        self.rest = ids[whole:]

    def _batch(self, ids: np.ndarray) -> None:
        padded = -(-len(ids) // self.length) * self.length
        mask = np.arange(padded) < len(ids)
        ids = np.concatenate([ids, np.zeros(padded - len(ids), ids.dtype)])
        columns = [pa.array(ids.astype(self.kind.to_pandas_dtype())), pa.array(mask)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._batch(self.rest)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the stream of ids in a ``tokens`` file; holds one batch at a time."""

    def __init__(self, uri: str):
        self.file = pa.ipc.open_file(open_file(uri))
        self.batch_tokens, self.at = 0, -1
        if self.file.num_record_batches:
            self._load(0)
            self.batch_tokens = len(self.ids)

    def _load(self, k: int) -> None:
        if self.at != k:
            self.at, self.ids = k, self.file.get_batch(k).column("ids").flatten().to_numpy()

    def pieces(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in views of at most one batch."""
        while length > 0:
            k, offset = divmod(start, self.batch_tokens)
            self._load(k)
            view = self.ids[offset : offset + length]
            yield view
            start, length = start + len(view), length - len(view)


def write_token_files(
    docs: DataFrame, folder: str, model_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Encode ``doc_id, text`` and write the shards; returns the manifest, one row per shard."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, total, n_docs, first, name = None, 0, 0, None, uuid.uuid4().hex
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = encoder(model_file)
                if writer is None:
                    writer = SequenceWriter(f"{folder}/tokens-{name}.arrow", sequence_length, words.vocab_size)
                    sink = create_file(f"{folder}/docs-{name}.arrow")
                    index = pa.ipc.new_file(sink, DOCS)
                    first = part.column("doc_id")[0].as_py()
                ids, starts = words.encode(part.column("text"), end_id)
                writer.write(ids)
                rows = [part.column("doc_id"), pa.array(total + starts[:-1]), pa.array(np.diff(starts))]
                index.write_batch(pa.record_batch(rows, schema=DOCS))
                total, n_docs = total + len(ids), n_docs + part.num_rows
        if writer is not None:
            writer.close()
            index.close()
            sink.close()
            files = [f"{folder}/{kind}-{name}.arrow" for kind in ("tokens", "docs")]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(["first_doc", "tokens_file", "docs_file", "n_docs", "n_tokens"], [first, *files, n_docs, total]))]
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    manifest = write_table(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, read back from its files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. The manifest has one row
    per shard, so its running total is taken on the driver.
    """
    spark = manifest.sparkSession
    shards, before = [], 0
    for s in sorted(manifest.collect(), key=lambda s: (s.first_doc is not None, s.first_doc)):
        shards.append((s.tokens_file, s.docs_file, before))
        before += s.n_tokens

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                tokens, index = SequenceReader(shard["tokens_file"]), pa.ipc.open_file(open_file(shard["docs_file"]))
                for k in range(index.num_record_batches):
                    docs = index.get_batch(k)
                    sums = []
                    for start, n in zip(docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy()):
                        crc = 0
                        for ids in tokens.pieces(int(start), int(n)):
                            crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                        sums.append(crc)
                    starts = pa.array(docs.column("start").to_numpy() + shard["before"])
                    columns = [docs.column("doc_id"), starts, docs.column("n_tokens"), pa.array(sums, pa.int64())]
                    yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.createDataFrame(shards, "tokens_file string, docs_file string, before long")
    return files.repartition(max(1, len(shards))).mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids, each closed by id 2, as token files and check them in by reading them back."""
    ship_package(spark)
    folder = new_run_dir(spark, "token-files")
    manifest = write_token_files(read(spark, root, "documents", "doc_id", "text"), folder, default_model(), end_id=2)
    return read_token_files(manifest)

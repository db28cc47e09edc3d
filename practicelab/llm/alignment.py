"""Which tokens of two tokenizers cover the same text, and which of them usually do.

Both split a text's bytes into tokens. Offsets where tokens of both end cut them into
groups, the smallest stretches that either tokenizer covers with whole tokens. Groups are
found by pointer jumping: every token points to the farthest token of the other side that
it overlaps, tokens that end together point no further, and replacing each pointer by its
target's own doubles its reach until all tokens of a group point to its last one.

Neither tokenizer has tokens that reach over a single space between two other characters.
So texts are cut there, and each distinct part of a batch is encoded and aligned once,
all parts together.

Two tokens are linked where they overlap. How often each pair of ids is linked in the whole
corpus is counted by Spark. The most frequent pairs, a bounded number, are broadcast to sum
up each document's counts; its other links meet their counts in a join.

Null, empty and undecodable texts have no tokens, and neither have texts that a tokenizer
changes. Rows with repeated or null ids are aligned each; an empty table gives no rows.
Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.tables import read, text_slices, tokenizer_file
from practicelab.llm.word_encoder import byte_letters
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

#: How byte-level models of this kind split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Anything that some library takes for white space.
BLANK = r"\s\p{Z}\x0b\x1c-\x1f\x{85}"
AT_SPACE = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
#: Bytes of text aligned at a time; a worker needs about a hundred times as much memory for it.
AT_ONCE = 2 << 20
#: Pairs of ids whose counts are broadcast.
COMMON_PAIRS = 500_000
ALIGNED = "doc_id long, n_a int, n_b int, n_groups int, n_links int, groups_sha256 string, links array<long>"


class ByteTokens:
    """A byte-level merge model from its ``tokenizers`` file; a text's tokens include those of a space before it."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        of_letter = {letter: byte for byte, letter in byte_letters().items()}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{file}: merges are not in the order of their ids")
        ranks = {bytes(map(of_letter.__getitem__, t)): i for t, i in model["vocab"].items() if all(c in of_letter for c in t) and i <= merged[-1]}
        self.encoding = tiktoken.Encoding(file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        spelled = {i: t for t, i in ranks.items()}
        self.bytes = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())

    def encode(self, parts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {p}") for p in parts]


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before every text by itself."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=file)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        spelled = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes = pa.array(spelled, pa.binary())

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self.library.encode(parts, num_threads=1)


@lru_cache(None)
def tokens_of(kind: type, file: str) -> ByteTokens | PieceTokens:
    """This worker's model from a file, kept between tasks."""
    return kind(file)


def lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Consecutive values in lists of the given sizes."""
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), values)


def joined(sizes: np.ndarray, values: pa.Array, between: str) -> pa.Array:
    """Consecutive texts put together, so many each."""
    return pc.binary_join(lists(sizes, values), pa.scalar(between, values.type))


def text_parts(texts: pa.Array) -> pa.Array:
    """Each text cut at the single spaces between two characters that are not blank."""
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    at_edge = pc.match_substring_regex(coded.dictionary, f"^$|^[{BLANK}]|[{BLANK}]$").to_numpy(zero_copy_only=False)
    if not at_edge.any():
        return parts
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    again = np.unique(row[at_edge[coded.indices.to_numpy()]])
    cut, whole = parts.to_pylist(), texts.take(pa.array(again)).to_pylist()
    for i, text in zip(again, whole):
        cut[i] = AT_SPACE.split(text)
    return pa.array(cut, pa.list_(pa.string()))


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side, the last token of ``b`` in its group, by pointer jumping."""
    n = len(a_ends)
    to_b = n + np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    to_a = np.where(a_ends[to_a] == b_ends, n + np.arange(len(b_ends)), to_a)  # tokens that end together are a group's last
    points = np.concatenate([to_b, to_a])
    while not np.array_equal(further := points[points], points):
        points = further
    return points[:n] - n, points[n:] - n


class AlignedParts:
    """Token ids, groups and links of distinct parts; empty where a tokenizer changes the part."""

    def __init__(self, parts: pa.Array, a: ByteTokens, b: PieceTokens):
        spaced = pc.binary_join_element_wise(pa.scalar(b" "), parts.cast(pa.binary()), pa.scalar(b""))
        ids, sizes, same = [], [], np.ones(len(parts), bool)
        for side in (a, b):
            found = side.encode(parts.to_pylist())
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for own in found for i in own), np.int64, int(sizes[-1].sum())))
            spelled = joined(sizes[-1], side.bytes.take(pa.array(ids[-1])), "")
            same &= pc.equal(spelled, spaced).to_numpy(zero_copy_only=False)
        self.same = same
        (a_ids, b_ids), (self.n_a, self.n_b) = [i[np.repeat(same, n)] for i, n in zip(ids, sizes)], [n * same for n in sizes]

        lengths = [pc.binary_length(side.bytes).to_numpy().astype(np.int64) for side in (a, b)]
        a_ends, b_ends = np.cumsum(lengths[0][a_ids]), np.cumsum(lengths[1][b_ids])
        a_group, b_group = group_ends(a_ends, b_ends)
        last = np.unique(b_group)
        a_group, b_group = np.searchsorted(last, a_group), np.searchsorted(last, b_group)
        part_of_group = np.repeat(np.arange(len(parts)), self.n_b)[last]
        self.n_groups = np.bincount(part_of_group, minlength=len(parts))

        first = np.searchsorted(b_ends, a_ends - lengths[0][a_ids], "right")
        overlaps = np.searchsorted(b_ends, a_ends) - first + 1
        linked = np.arange(overlaps.sum()) - np.repeat(np.cumsum(overlaps) - overlaps - first, overlaps)
        links = np.repeat(a_ids, overlaps) * len(b.bytes) + b_ids[linked]
        self.n_links = np.bincount(np.repeat(np.repeat(np.arange(len(parts)), self.n_a), overlaps), minlength=len(parts))
        self.links = lists(self.n_links, pa.array(links))

        names = pa.array(map(str, range(max(len(a.bytes), len(b.bytes)))), pa.large_string())
        sides = [joined(np.bincount(g, minlength=len(last)), names.take(pa.array(i)), ",") for g, i in ((a_group, a_ids), (b_group, b_ids))]
        self.groups = joined(self.n_groups, pc.binary_join_element_wise(*sides, pa.scalar("|", names.type)), ";")


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers on every row of ``doc_id, text``.

    Returns ``doc_id``, the numbers of tokens, groups and links, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``, and ``links``, each as its byte-level id times the number of pieces plus the piece's id.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokens_of(ByteTokens, byte_file), tokens_of(PieceTokens, piece_file)
        for batch in batches:
            for part in text_slices(batch, "text", AT_ONCE):
                cut = text_parts(part.column("text"))
                coded, sizes = cut.flatten().dictionary_encode(), pc.list_value_length(cut).to_numpy().astype(np.int64)
                aligned, codes = AlignedParts(coded.dictionary, a, b), coded.indices.to_numpy()
                changed = np.zeros(part.num_rows, bool)
                changed[np.repeat(np.arange(part.num_rows), sizes)[~aligned.same[codes]]] = True
                changed |= pc.equal(part.column("text"), "").to_numpy(zero_copy_only=False)
                codes, sizes = codes[np.repeat(~changed, sizes)], sizes * ~changed
                ends = np.concatenate([[0], np.cumsum(sizes)])

                def total(of_part: np.ndarray) -> pa.Array:
                    upto = np.concatenate([[0], np.cumsum(of_part[codes])])[ends]
                    return pa.array(np.diff(upto).astype(np.int32))

                numbers = [total(n) for n in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
                groups = joined(sizes, aligned.groups.take(pa.array(codes)), ";")
                digests = ["" if c else hashlib.sha256(g.as_buffer()).hexdigest() for c, g in zip(changed.tolist(), groups)]
                links = lists(numbers[3].to_numpy(), aligned.links.take(pa.array(codes)).flatten()).cast(pa.list_(pa.int64()))
                columns = [part.column("doc_id"), *numbers, pa.array(digests, pa.string()), links]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return docs.mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """``link, count, best`` of every linked pair of ids; ``best`` is 1 if no other id is linked with its piece more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = counts.withColumn("piece", F.col("link") % pieces)
    # One row for each piece of the model.
    most = F.broadcast(counts.groupBy("piece").agg(F.max("count").alias("most")))
    return counts.join(most, "piece").select("link", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))


def align_and_count(docs: DataFrame, byte_file: str, piece_file: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """:func:`align` without the links, plus ``n_best`` and ``count_sum``: how many links are their piece's most frequent, and all links' counts."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "alignment")
    numbered = align(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id())
    aligned = spark.read.parquet(write_table(numbered, f"{folder}/aligned"))
    counts = spark.read.parquet(write_table(link_counts(aligned, len(PieceTokens(piece_file).bytes)), f"{folder}/counts"))
    common = spark.read.parquet(write_table(counts.orderBy(F.desc("count"), "link").limit(common_pairs), f"{folder}/common"))
    met = aligned.select("row", F.explode("links").alias("link")).join(F.broadcast(common), "link", "left")

    def sums(links: DataFrame) -> DataFrame:
        return links.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))

    rare = met.where("count is null").select("row", "link").join(counts, "link")
    summed = sums(met.where("count is not null")).unionByName(sums(rare)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    summed = aligned.drop("links").join(summed, "row", "left").drop("row")
    return summed.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")})


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the piece model's tokens match in every document."""
    docs = read(spark, root, "documents", "doc_id", "text")
    rows = align_and_count(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""SentencePiece ids of texts by a lattice of joins, and texts from ids.

Texts fall into units that no piece reaches across: runs of letters or of other
signs, with the spaces before them. Each distinct unit is encoded once. Its
substrings, as long as the longest piece at most, are joined to the piece table; the
pieces found are the edges of the unit's lattice, and folding over them leaves the
unit's cuts. For a unigram model the fold is Viterbi's: the best way to each place.
For a merge model it takes edges by rank and joins neighbours, as Viterbi would give
other ids than the model's own rule.

Texts are large, so they stay where they are. Their files are read twice, in parts of
consecutive rows: first for the units of each part, then to put the ids together from
the table of the units that the part needs. Units of most parts, a bounded number, have
one table for all. Units beyond :data:`LONGEST` characters are rare and would make a
lattice without bound, so the ``sentencepiece`` library encodes them in place.

Null texts are empty and have no ids. Equal texts are encoded alike, rows with
repeated or null ids each; an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.tables import read, read_files, text_slices, tokenizer_file
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

SPACE = "▁"
UNIT = rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}]+|{SPACE}+"
#: Units with more characters are encoded where they stand.
LONGEST = 100
#: Units in the table for all parts.
COMMON_UNITS = 300_000
#: Rows of a file whose texts share a table of units.
PART_ROWS = 4096
#: Signs that end a word's letters, and are a unit together.
MARKS = string.punctuation + string.digits
#: What an unknown character costs a unigram path, beyond the least likely piece.
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """The piece table of a ``.model`` file. Raises ValueError if its pieces or normalizer don't fit :data:`UNIT`."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(file, "rb") as f:
            self.data = f.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(self.data)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{file}: only models that leave texts as they are can be used")
        self.library = SentencePieceProcessor(model_proto=self.data)
        self.merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        ordinary = (model.SentencePiece.NORMAL, model.SentencePiece.USER_DEFINED)
        self.pieces = [(p.piece, i, float(p.score)) for i, p in enumerate(model.pieces) if p.type in ordinary]
        crossing = [p for p, _, _ in self.pieces if len(regex.findall(UNIT, p)) > 1]
        if crossing:
            raise ValueError(f"{file}: pieces reach across words: {crossing[:5]}")
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == model.SentencePiece.BYTE]
        self.unknown = self.library.unk_id()
        self.longest = max((len(p) for p, _, _ in self.pieces), default=1)
        self.lowest = min((s for _, _, s in self.pieces), default=0.0)


def merged_cuts(length: Column, edges: Column) -> Column:
    """Cuts left when each edge, best first, joins two neighbours if it spans just them."""

    def join(cuts: Column, e: Column) -> Column:
        at = F.array_position(cuts, e["start"]).cast("int")
        spans_two = (at > 0) & (F.get(cuts, at + 1) == e["end"])
        return F.when(spans_two, F.array_remove(cuts, F.get(cuts, at))).otherwise(cuts)

    ranked = F.transform(edges, lambda e: F.struct((-e["score"]).alias("rank"), e["start"].alias("start"), e["end"].alias("end")))
    return F.aggregate(F.sort_array(F.filter(ranked, lambda e: e["end"] - e["start"] > 1)), F.sequence(F.lit(0), length), join)


def best_cuts(length: Column, edges: Column, unknown_score: float) -> Column:
    """Viterbi's fold: for each place the likeliest way there; returns the last place's cuts."""
    step = "struct<score:double,back:int,cuts:array<int>>"  # of equal ways, the one with the longest last piece is the largest
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("back"), F.array(F.lit(0)).alias("cuts")).cast(step))

    def extend(ways: Column, end: Column) -> Column:
        def reach(begin: Column, score: Column) -> Column:
            way = F.get(ways, begin)
            return F.struct((way["score"] + score).alias("score"), (-begin).alias("back"), F.concat(way["cuts"], F.array(end)).alias("cuts")).cast(step)

        known = F.transform(F.filter(edges, lambda e: e["end"] == end), lambda e: reach(e["start"], e["score"]))
        single = F.exists(edges, lambda e: (e["end"] == end) & (e["start"] == end - 1))
        lone = F.when(single, F.array().cast(f"array<{step}>")).otherwise(F.array(reach(end - 1, F.lit(unknown_score))))
        return F.concat(ways, F.array(F.array_max(F.concat(known, lone))))

    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), start, extend), -1)["cuts"]


def encode_units(words: DataFrame, model: PieceModel) -> DataFrame:
    """``unit, parts, ids`` for each row ``unit, parts`` with distinct units."""
    # The piece table is as large as the model's vocabulary. The empty piece, at each unit's start, keeps units without any other.
    table = F.broadcast(words.sparkSession.createDataFrame([*model.pieces, ("", None, 0.0)], "piece string, id int, score double"))
    starts = words.select("unit", "parts", F.posexplode(F.sequence(F.lit(1), F.char_length("unit"))).alias("start", "from"))
    starts = starts.withColumn("parts", F.when(F.col("start") == 0, F.col("parts")))  # they go with the empty piece alone
    reach = F.least(F.lit(model.longest), F.char_length("unit") - F.col("start"))
    least = F.when(F.col("start") == 0, 0).otherwise(1)
    spans = starts.select("unit", "parts", "start", F.explode(F.sequence(least, reach)).alias("n"), "from")
    found = spans.withColumn("piece", F.substring("unit", F.col("from"), F.col("n"))).join(table, "piece")
    edge = F.struct("start", (F.col("start") + F.col("n")).alias("end"), "id", "score")
    parts = F.first(F.when(F.col("n") == 0, F.col("parts")), ignorenulls=True).alias("parts")
    lattice = found.groupBy("unit").agg(parts, F.collect_list(F.when(F.col("id").isNotNull(), edge)).alias("edges"))
    length = F.char_length("unit")
    cuts = merged_cuts(length, F.col("edges")) if model.merges else best_cuts(length, F.col("edges"), model.lowest - UNKNOWN_PENALTY)

    def piece_ids(begin: Column, end: Column) -> Column:
        edge = F.get(F.filter("edges", lambda e: (e["start"] == begin) & (e["end"] == end)), F.lit(0))
        raw = F.encode(F.substring("unit", begin + 1, end - begin), "UTF-8")
        if model.byte_ids:
            known = F.array(*map(F.lit, model.byte_ids))
            spelled = F.transform(F.sequence(F.lit(1), F.length(raw)), lambda k: F.get(known, F.conv(F.hex(F.substring(raw, k, F.lit(1))), 16, 10).cast("int")))
        else:
            spelled = F.array(F.lit(model.unknown))
        return F.when(edge.isNotNull(), F.array(edge["id"])).otherwise(spelled)

    lattice = lattice.withColumn("cuts", cuts)
    ids = F.flatten(F.transform(F.slice("cuts", F.lit(1), F.size("cuts") - 1), lambda c, i: piece_ids(c, F.get("cuts", i + 1))))
    return lattice.select("unit", "parts", ids.alias("ids"))


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' parts, each to be read with a space before it, and the number of each text's parts."""
    plain = pc.split_pattern(texts, " ")
    spaced = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " "))).to_numpy(zero_copy_only=False)
    if spaced.any():  # runs of spaces stay with what follows them
        lists = [regex.findall(r" +[^ ]+| +", f" {t}") if s else None for t, s in zip(texts.to_pylist(), spaced)]
        lists = [[p[1:] for p in own] if own is not None else rest for own, rest in zip(lists, plain.to_pylist())]
        plain = pa.array(lists, pa.list_(pa.string()))
    sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(plain).to_numpy(zero_copy_only=False))
    plain = pc.if_else(pc.equal(texts, ""), pa.scalar([], plain.type), plain)
    return plain.flatten(), sizes


def units(word: str) -> list[str]:
    """The units of a part of a text with a space before it, in order; spaces are written as the model's space sign."""
    letters = word.rstrip(MARKS)
    if letters.isalpha():  # most words; the expression takes many times as long
        return [SPACE + letters, word[len(letters) :]] if len(letters) < len(word) else [SPACE + letters]
    return regex.findall(UNIT, SPACE + word.replace(" ", SPACE))


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Consecutive rows of the same ``part``, in slices of bounded size."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for begin, end in zip(bounds, bounds[1:]):
            for rows in text_slices(batch.slice(begin, end - begin), "text"):
                yield int(part[begin]), rows


def units_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, unit``: the distinct units of each part, but for the longest."""

    def table() -> pa.RecordBatch:
        kept = sorted(u for u in found if len(u) <= LONGEST)
        return pa.RecordBatch.from_pydict({"part": pa.array(np.full(len(kept), now, np.int32)), "unit": pa.array(kept, pa.string())})

    now, words, found = 0, set(), set()
    for part, rows in by_part(batches):
        if part != now:
            yield table()
            now, words, found = part, set(), set()
        new = set(pc.unique(text_parts(rows.column("text"))[0]).to_pylist()) - words
        words |= new
        for word in new:
            found.update(units(word))
    yield table()
    pa.default_memory_pool().release_unused()  # the worker stays


def unit_table(*folders: str) -> tuple[pa.Array, pa.ListArray]:
    """The units in the folders' files, and their ids. Arrow's arrays take a tenth of the room of a dictionary."""
    columns = pa.schema({"unit": pa.string(), "ids": pa.list_(pa.int32())})
    tables = [read_files(f, columns.names) for f in folders]
    found = pa.concat_tables([columns.empty_table(), *[t.cast(columns) for t in tables if t.num_rows]]).combine_chunks()
    return pa.concat_arrays(found["unit"].chunks or [pa.array([], pa.string())]), pa.concat_arrays(found["ids"].chunks or [pa.array([], columns.field("ids").type)])


def word_ids(words: list[str], known: pa.Array, ids: pa.ListArray, library) -> pa.ListArray:
    """The ids of each word, from those of its units."""
    own = [units(w) for w in words]
    ends = np.cumsum([0, *map(len, own)])
    parts = pa.array(chain.from_iterable(own), pa.string())
    place = pc.index_in(parts, value_set=known)
    if place.null_count:
        absent = parts.filter(place.is_null()).to_pylist()
        ids = pa.concat_arrays([ids, pa.array([np.frombuffer(long_unit(library, u), np.int32) for u in absent], ids.type)])
        place = pc.replace_with_mask(place, place.is_null(), pa.array(np.arange(len(ids) - len(absent), len(ids)), pa.int32()))
    found = ids.take(place)
    return pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[ends], pa.int32()), found.values)


def long_unit(library, unit: str) -> bytes:
    """Ids of a unit in no table. The library puts a space before every text, so one of the unit's own is left out."""
    if len(unit) <= LONGEST:
        raise KeyError(f"no ids for {unit!r}: the texts have changed since their units were encoded")
    if unit.startswith(SPACE):
        return np.array(library.encode(unit[1:].replace(SPACE, " ")) or library.encode(" ")[:1], np.uint32).tobytes()
    return np.array(library.encode(f"\n{unit}")[2:], np.uint32).tobytes()


def with_parts(files: DataFrame) -> DataFrame:
    """Rows read from files, with the ``part`` of its file that each is in. Parts that share a number share their table."""
    stretch = F.floor(F.col("_metadata.row_index") / PART_ROWS)
    return files.withColumn("part", F.hash("_metadata.file_path", stretch))


def texts_of(library, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids; null ids give a null text."""
    return pa.array((library.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in ids), pa.string())


def encode(docs: DataFrame, model_file: str, common_units: int = COMMON_UNITS, read_back: bool = False) -> DataFrame:
    """``doc_id, text, ids`` of every row of ``doc_id, text``. Rows without a ``part`` (:func:`with_parts`) are written to files first.

    With ``read_back`` also ``decoded``, the text of the ids, made by the same Python workers: a
    second step would have workers of its own beside them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model, folder = PieceModel(model_file), new_run_dir(spark, "pieces")
    if "part" not in docs.columns:
        docs = with_parts(spark.read.parquet(write_table(docs.select("doc_id", "text"), f"{folder}/texts")))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, "part")
    # Lattices take some 50 times the room of their units, so these go to more partitions than others.
    spread = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select("part", "text").mapInArrow(units_of_parts, "part int, unit string").repartition(spread, "unit")
    coded = encode_units(found.groupBy("unit").agg(F.collect_set("part").alias("parts")), model)
    coded = spark.read.parquet(write_table(coded, f"{folder}/units"))
    common = coded.select("unit", F.size("parts").alias("n")).orderBy(F.desc("n"), "unit").limit(common_units).select("unit")
    common = write_table(coded.join(F.broadcast(common), "unit", "left_semi").select("unit", "ids"), f"{folder}/common")
    rare = coded.join(F.broadcast(spark.read.parquet(common).select("unit")), "unit", "left_anti")
    rare = rare.select(F.explode("parts").alias("part"), "unit", "ids").repartition("part")
    rare.write.partitionBy("part").parquet(f"{folder}/rare")
    shared = spark.sparkContext.broadcast(model.data)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library, now = SentencePieceProcessor(model_proto=shared.value), None
        for part, rows in by_part(batches):
            if part != now:
                now, (known, known_ids) = part, unit_table(common, f"{folder}/rare/part={part}")
            words, sizes = text_parts(rows.column("text"))
            words = words.dictionary_encode()
            lists = word_ids(words.dictionary.to_pylist(), known, known_ids, library)
            placed = lists.take(words.indices)
            ends = placed.offsets.to_numpy()[np.concatenate([[0], np.cumsum(sizes)])]
            placed = pa.ListArray.from_arrays(ends, placed.values)
            columns = {"doc_id": rows.column("doc_id"), "text": rows.column("text"), "ids": placed}
            yield pa.RecordBatch.from_pydict(columns | ({"decoded": texts_of(library, placed)} if read_back else {}))
        pa.default_memory_pool().release_unused()  # the worker stays

    return docs.mapInArrow(place, "doc_id long, text string, ids array<int>" + ", decoded string" * read_back)


def decoded(spark: SparkSession, model_file: str) -> Callable[[str], Column]:
    """A column function that gives the text of ids. Null ids give a null text; the model's space sign comes back as a space."""
    shared = spark.sparkContext.broadcast(PieceModel(model_file).data)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        from sentencepiece import SentencePieceProcessor

        return texts_of(SentencePieceProcessor(model_proto=shared.value), ids)

    return text


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``."""
    return encoded.select("doc_id", decoded(encoded.sparkSession, model_file)("ids").alias("text"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ids of every document's whole text, the digest of the text they decode to, and whether it is the document's."""
    file = tokenizer_file("piece_bpe_32k.model")
    docs = with_parts(read(spark, root, "documents", "doc_id", "text"))
    return encode(docs, file, read_back=True).select(
        "doc_id", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), (F.col("decoded") == F.col("text")).alias("same_text")
    )

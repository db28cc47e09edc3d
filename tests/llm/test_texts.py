"""Encoding, packing, token files, fingerprints and near-duplicates against brute force."""

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from practicelab.llm import fingerprint, packing, pieces, simhash, token_files
from practicelab.llm.tables import tokenizer_file
from practicelab.llm.word_encoder import default_model
from practicelab.sources.publish import new_run_dir
from tests.llm.rows import documents, odd_documents, sentence


def token_ids(text, end):
    return [*Tokenizer.from_file(default_model()).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_piece_without_gaps(spark):
    rows = packing.pack(documents(spark), default_model(), end_id=0, capacity=64).collect()
    expected = []
    for doc_id, text in odd_documents():
        ids = token_ids(text, 0)
        expected += [(str(doc_id), k // 64, k, len(ids[k : k + 64]), crc(ids[k : k + 64])) for k in range(0, len(ids), 64)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_opens_as_few_sequences_as_plain_best_fit():
    draw = random.Random(5)
    for _ in range(50):
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 80))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= n]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 20) - n)
        plan = packing.plan_best_fit(Counter(lengths), 20)
        used = set()
        for k, (length, rank, first, each, _) in enumerate(plan):
            end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else lengths.count(length)
            used |= {first + i // each for i in range(end - rank)}
        assert len(used) <= len(rooms)


def test_token_files_give_back_every_document(spark):
    manifest = token_files.write_token_files(documents(spark), new_run_dir(spark, "token-files"), default_model(), end_id=2, sequence_length=16)
    rows = token_files.read_token_files(manifest).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in rows) == sorted(
        (str(i), len(ids), crc(ids)) for i, t in odd_documents() for ids in [token_ids(t, 2)]
    )
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for common in (3, 100_000):  # most units by join, then all by broadcast
        encoded = pieces.encode(documents(spark), model, common_units=common)
        got = sorted((str(r.doc_id), r.ids) for r in encoded.collect())
        assert got == sorted((str(i), library.encode(t or "")) for i, t in odd_documents())
    texts = sorted((str(r.doc_id), r.text) for r in pieces.decode(encoded, model).collect())
    assert texts == sorted((str(i), (t or "").replace("▁", " ")) for i, t in odd_documents())


def test_texts_are_encoded_part_by_part_where_they_are(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "PART_ROWS", 3)
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(documents(spark), model, common_units=3)
    library = SentencePieceProcessor(model_file=model)
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == sorted((str(i), library.encode(t or "")) for i, t in odd_documents())
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_every_document_is_decoded_again(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = pieces.encoded_documents(spark, str(tmp_path))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "EvalPython" not in plan  # one set of Python workers encodes and decodes
    rows = encoded.collect()
    texts = [(str(i), t or "", (t or "").replace("▁", " ")) for i, t in odd_documents()]
    want = sorted((i, hashlib.sha256(back.encode()).hexdigest(), back == t) for i, t, back in texts)
    assert sorted((str(r.doc_id), r.decoded_sha256, r.same_text) for r in rows) == want


def test_unigram_models_take_the_likeliest_path(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as protocol

    draw, model = random.Random(3), protocol.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.add_dummy_prefix = "identity", False, True
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    made = {a + b for a in ("", "▁") for n in (1, 2, 3) for b in ("".join(draw.choices("abc", k=n)) for _ in range(30))} | {"▁", *"abc"}
    for piece in sorted(made):
        model.pieces.add(piece=piece, score=-draw.uniform(1, 9))
    file = tmp_path / "made-up.model"
    file.write_bytes(model.SerializeToString())
    texts = [(i, " ".join("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(6))) for i in range(30)]
    library = SentencePieceProcessor(model_file=str(file))
    assert {r.doc_id: r.ids for r in pieces.encode(documents(spark, texts), str(file)).collect()} == {i: library.encode(t) for i, t in texts}


def test_fingerprints_of_edits_and_neighbours(spark):
    docs = [(i, t) for i, t in odd_documents() if i is not None and i != 7]
    rows = {r.doc_id: r for r in fingerprint.compare_with_edits(documents(spark, docs)).collect()}
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    for k, (i, text) in enumerate(docs):
        third, following = len(text) // 3, docs[(k + 1) % len(docs)][1]
        edited = text[: len(text) - third] + following[:third]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1.0
    assert rows[2].fingerprint == rows[3].fingerprint == rows[4].fingerprint == ""
    assert fingerprint.compare_with_edits(documents(spark)).count() == len(odd_documents())


def weighted_jaccard(a, b):
    x, y = (Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (a.split(), b.split()))
    return sum((x & y).values()) / sum((x | y).values())


def likeness_errors(spark, pairs):
    """Estimated less true weighted Jaccard similarity of each pair of texts."""
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(pairs, "a string, b string")
    rows = fingerprint.with_signature(fingerprint.with_signature(rows, "a", "x"), "b", "y")
    got = np.array([r[0] for r in rows.select(fingerprint.likeness(F.col("x"), F.col("y"))).collect()])
    return got - [weighted_jaccard(a, b) for a, b in pairs]


def test_likeness_is_the_weighted_jaccard_similarity(spark):
    """Texts made of repeated lines, so that terms have many weights; the mean error over many pairs must vanish."""
    draw, pairs = random.Random(7), []
    for k in range(150):
        lines = [sentence(1000 * k + i, 12) for i in range(20)]
        pairs.append(tuple(" ".join(line for line in lines for _ in range(draw.choice((0, 1, 1, 2, 5)))) for _ in "ab"))
    errors = likeness_errors(spark, pairs)
    assert abs(errors.mean()) < 0.03 and np.abs(errors).max() < 0.25


def test_heavy_terms_count_by_their_weight(spark):
    """Texts that share little but one line, which is most of either as it is repeated so often."""
    pairs = []
    for k in range(60):
        shared = f"{sentence(k, 6)} " * 60
        pairs.append((shared + sentence(1000 + k, 150), shared + sentence(2000 + k, 150)))
    errors = likeness_errors(spark, pairs)
    assert abs(errors.mean()) < 0.03 and np.abs(errors).max() < 0.2


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    docs = [d for d in odd_documents() if d[0] is not None]
    for k in range(40):  # families of long texts that differ in their last words
        docs += [(100 + 10 * k + j, sentence(k, 400) + f" end{j}" * (j % 3)) for j in range(4)]
    prints = {i: plain_fingerprint(t) for i, t in docs}
    root = {i: i for i in prints}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = simhash.near_duplicate_groups(documents(spark, docs)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted((i, f"{prints[i]:016x}", find(i)) for i, _ in docs)
    assert len(set(find(i) for i in prints)) < len(prints) - 40


@pytest.mark.parametrize("size", [300, 5000])
def test_bit_slices_find_all_pairs_in_reach(size):
    draw = np.random.default_rng(size)
    values = draw.integers(0, 2**63, 60, np.uint64)[draw.integers(0, 60, size)] ^ (np.uint64(1) << draw.integers(0, 64, size).astype(np.uint64))
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    i, j = np.nonzero(np.triu(distance <= 3, 1))
    got = {(int(a), int(b)) for x, y in simhash.pairs_in_reach(values, np.full(size, size), 3) for a, b in zip(x, y)}
    assert got == set(zip(i.tolist(), j.tolist()))


def test_empty_tables_give_no_rows(spark):
    empty, model = documents(spark, []), tokenizer_file("piece_bpe_32k.model")
    assert packing.pack(empty, default_model()).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert fingerprint.compare_with_edits(empty).count() == 0
    assert pieces.encode(empty, model).count() == 0
    assert os.path.exists(model)


def test_ids_of_units_are_kept_in_little_room(tmp_path):
    names = [f"{pieces.SPACE}w{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}{chr(97 + n // 676)}" for n in range(10_000)]
    pq.write_table(pa.table({"unit": names, "ids": pa.array([[n, n + 1] for n in range(10_000)], pa.list_(pa.int32()))}), tmp_path / "units.parquet")
    known, ids = pieces.unit_table(str(tmp_path), str(tmp_path / "none"))
    assert known.nbytes + ids.nbytes < 40 * len(names)
    assert pieces.word_ids([names[7][1:], names[3][1:], names[7][1:]], known, ids, None).to_pylist() == [[7, 8], [3, 4], [7, 8]]

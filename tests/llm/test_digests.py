"""Copies by block names, Merkle proofs and token alignment against brute force."""

import hashlib
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from practicelab.llm import alignment, merkle, same_text
from practicelab.llm.tables import tokenizer_file
from practicelab.llm.word_encoder import byte_letters
from practicelab.sources.publish import new_run_dir
from tests.llm.rows import documents, odd_documents, sentence


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block", [3, 64, 1 << 20])
def test_of_equal_texts_the_largest_id_stays(spark, block):
    draw = random.Random(block)
    docs = odd_documents() + [(100 + i, "".join(draw.choices("aAbÉé", k=draw.randrange(7)))) for i in range(150)]
    docs += [(300, "Stone " * 40), (301, "stone " * 40), (302, "stone " * 39 + "stonE!"), (303, "STONE " * 40)]
    groups = defaultdict(list)
    for i, text in docs:
        groups[(text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = sorted((str(i), str(largest[t]), len(ids), sha(t)) for t, ids in groups.items() for i in ids)
    rows = same_text.keep_one_of_each_text(documents(spark, docs), block).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == want
    kept = [r.text_sha256 for r in rows if r.kept]
    assert len(kept) == len(set(kept)) == len(groups) and all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_blocks_that_share_a_hash_keep_names_of_their_own(spark):
    # Made-up hashes: three different blocks have the same.
    found = spark.createDataFrame([(1, b"a"), (1, b"b"), (1, b"b"), (1, b"c"), (2, b"d"), (2, b"d")], "hashed long, block binary")
    names, shared = same_text.number_blocks(found, new_run_dir(spark, "blocks"))
    assert [r.hashed for r in names.collect()] == [2]
    assert sorted((r.hashed, bytes(r.block)) for r in shared.collect()) == [(1, b"a"), (1, b"b"), (1, b"c")]
    assert len({r.own_name for r in shared.collect()} | {r.name for r in names.collect()}) == 4


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch):
    """Groups of one to 150 rows, in blocks of four leaves, so that trees have up to four tables."""
    monkeypatch.setattr(merkle, "HEIGHT", 2)
    sizes = {None: 3, "": 1, "a": 150, "b": 4, "c": 5, "d": 17, "é": 16}
    rows = [(k, group, sha(f"{group}{k}")) for group, n in sizes.items() for k in range(n)]
    rows += [(None, "a", sha("a row without a key")), (7, "a", sha("a row with a repeated key"))]
    table = spark.createDataFrame(rows, "key long, lang string, digest string").repartition(5)
    proven = merkle.prove(table, "lang", "key").withColumn("folded", merkle.folded_root(F.col("digest")))
    got = {r.digest: r for r in proven.withColumn("proof", merkle.proof()).withColumn("other", merkle.folded_root(F.lit(sha("x")))).collect()}
    own = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in sizes}
    trees = {g: levels([r[2] for r in own[g]]) for g in sizes}
    top = levels([trees[g][-1][0] for g in sizes])
    assert len(got) == len(rows)
    for place, group in enumerate(sizes):
        for number, row in enumerate(own[group]):
            siblings = []
            for tree, at in ((trees[group], number), (top, place)):
                for level in tree[:-1]:
                    siblings += level[at ^ 1 : (at ^ 1) + 1]
                    at //= 2
            r = got[row[2]]
            assert (r.proof, r.subroot, r.root) == ("".join(siblings), trees[group][-1][0], top[-1][0])
            assert r.folded == r.root != r.other
    assert merkle.prove(table.limit(0), "lang", "key").count() == 0


@pytest.mark.parametrize("height", range(9))
def test_nodes_have_addresses_of_their_own_and_halves_stay_together(height):
    places = merkle.addresses(height)
    assert sorted(np.concatenate(places).tolist()) == list(range(2 ** (height + 1) - 1))
    upper = np.concatenate(places[: (height + 1) // 2 or 1])
    assert sorted(upper.tolist()) == list(range(len(upper)))


def test_tampered_documents_are_found(spark, tmp_path):
    docs = [(i, sentence(i, 5) if i % 5 else None, ("en", "fr", None)[i % 3], "a", None if i % 4 == 0 else 30) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    rows = merkle.document_proofs(spark, str(tmp_path)).collect()
    tampered = {i for i, *_, n in docs if n is not None and zlib.crc32(str(i).encode()) % 7 == 0}
    assert tampered and {r.doc_id for r in rows if not r.verified} == tampered and len(rows) == len(docs)
    fields = [("1", "1:1"), ("a", "1:a"), ("fr", "2:fr"), ("30", "2:30")]
    text = docs[1][1]
    assert next(r.leaf for r in rows if r.doc_id == 1) == sha("".join(f for _, f in fields) + f"{len(text)}:{text}")


def plain_alignment(docs):
    """Every document's columns by comparing all byte ranges of neighbouring tokens."""
    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = {v: k for k, v in byte_letters().items()}
    counts, found = Counter(), []
    for doc_id, text in docs:
        whole = f" {text or ''}".encode()
        sides = [
            [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(whole.decode(), add_special_tokens=False).ids],
            [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b_model.encode(text or "")],
        ]
        if not text or any(b"".join(t for _, t in side) != whole for side in sides):
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for (i, _), e in zip(side, own) if last < e <= end) for side, own in zip(sides, ends)))
            last = end
        links, begin = [], 0
        for (b, t), end in zip(sides[1], ends[1]):
            links += [(a, b) for (a, s), e in zip(sides[0], ends[0]) if e > begin and e - len(s) < end]
            begin = end
        counts.update(links)
        found.append((doc_id, len(sides[0]), len(sides[1]), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(
        (str(i), a, b, groups.count(";") + 1 if groups else 0, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), sha(groups) if groups else "")
        for i, a, b, links, groups in found
    )


def test_aligned_tokens_equal_all_overlaps(spark):
    docs = [d if d[0] not in (5, 6) else (d[0], sentence(1, 300)) for d in odd_documents()]
    docs += [(20, "\n a\n  b \n\nc 　 d e  "), (21, " lead"), (22, "one ▁ two"), (23, "<|endoftext|> <unk> don't\tstop\x1c now"), (24, "é नमस्ते 🧪🧪 x\x00y")]
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    for common in (10, 100_000):  # most counts by join, then all by broadcast
        rows = alignment.align_and_count(documents(spark, docs), *files, common_pairs=common).collect()
        got = sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows)
        assert got == plain_alignment(docs)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert same_text.keep_one_of_each_text(empty).count() == 0
    assert alignment.align_and_count(empty, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0

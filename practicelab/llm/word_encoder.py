"""Token ids of whole texts from a ``tokenizers`` model file, encoding each distinct word once.

The model splits at white space before anything else, and most words are letters
with punctuation behind them, which it splits too. A batch is therefore cut into
such parts and dictionary-encoded by Arrow, only parts not seen lately go through
the tokenizer, and the ids are put together by array gathers.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from practicelab.llm.tables import tokenizer_file
from practicelab.llm.worker_memory import remember

#: Letters whose lower case and composed form are one fixed letter, then ASCII punctuation.
PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:-@\[-^`{-~]*$"
MARKS = "".join(c for c in string.punctuation if c != "_")
LATIN_LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: Parts of words remembered before the memory starts afresh; some 150 MB.
REMEMBERED = 700_000


def default_model() -> str:
    """The word-level model among the tokenizer files."""
    return tokenizer_file("word_bpe_49k.json")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level models use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes Arrow string arrays. One per Python worker: see :func:`encoder`."""

    def __init__(self, model_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(model_file)
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.letters = byte_letters()
        self.tokenizer.model._resize_cache(0)
        self.known: dict[str, bytes] = {}  # ids of parts seen lately

    def _learn(self, part: str) -> bytes:
        """Ids of a new part; plain letters skip the model's normalizer, which costs more than the merges."""
        if part.isascii() and part.isalpha():
            ids = [t.id for t in self.tokenizer.model.tokenize(part)]
        elif LATIN_LETTERS.fullmatch(part):
            mapped = part.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.tokenizer.model.tokenize(mapped)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self.known[part] = data = array("I", ids).tobytes()
        return data

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word, put together from its letters and the marks behind them."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        letters = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, MARKS)), words)
        marks = pc.if_else(plain, pc.replace_substring_regex(words, "^[^!-/:-@\\[-^`{-~]+", ""), "")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        known, learn = self.known.get, self._learn
        ids = [i if (i := known(p)) is not None else learn(p) for p in parts.dictionary.to_numpy(zero_copy_only=False)]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        distinct = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), np.frombuffer(b"".join(ids), np.uint32))
        in_turn = distinct.take(pa.array(parts.indices.to_numpy().reshape(2, -1).T.ravel()))
        return pa.ListArray.from_arrays(in_turn.offsets.to_numpy()[::2], in_turn.values)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and where each text begins (with the total last). Null is empty."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        placed = self._word_ids(coded.dictionary).take(coded.indices)
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        text_ends = placed.offsets.to_numpy()[np.cumsum(per_text)].astype(np.int64)
        return (
            np.insert(placed.values.to_numpy(), text_ends, end_id),
            np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)]),
        )


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(model_file: str) -> WordEncoder:
    """This worker's encoder for a model file, kept between tasks."""
    remember("encoder", _ENCODERS.clear)
    if model_file not in _ENCODERS:
        _ENCODERS[model_file] = WordEncoder(model_file)
    return _ENCODERS[model_file]

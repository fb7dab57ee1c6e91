"""Subword ids of many texts, encoding each distinct word once.

The vocabulary splits at white space before it merges, so a text's ids are those
of its words in a row.  Words are told apart by hash, looked up in a table kept
by the Python worker, and turned into strings and encoded only when new.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from salestar.llm.words import AS_WRITTEN, locate_words, slices

TOKENIZER_FILE = "word_bpe_49k.json"
KEPT_WORDS = 1_000_000
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!]*)")
# Byte-level vocabularies write each byte as a letter; bytes without a printable Latin-1 character take the letters from 256 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(UNPRINTABLE)}


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Ids of words in one pool, found by the words' hashes; about KEPT_WORDS of them are remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.hashes = np.empty(0, np.uint64)
        self.begin, self.end = np.empty(0, np.int32), np.empty(0, np.int32)
        self.pool = np.empty(0, np.uint16)

    def encode(self, run: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of a run of texts, and each text's end among them after a leading 0."""
        hashes, bounds, starts = locate_words(run, AS_WRITTEN, b".,")
        if not len(hashes):
            return np.empty(0, np.uint16), bounds
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        begin, end = np.empty((2, len(distinct)), np.int32)
        begin[known], end[known] = self.begin[at[known]], self.end[at[known]]
        ids, ends = self._encode_new(run, starts, first[~known])
        pool = np.concatenate([self.pool, ids])
        begin[~known], end[~known] = ends[:-1] + len(self.pool), ends[1:] + len(self.pool)
        if len(self.hashes) < KEPT_WORDS:
            merged = np.argsort(np.concatenate([self.hashes, distinct[~known]]), kind="stable")
            self.hashes = np.concatenate([self.hashes, distinct[~known]])[merged]
            self.begin = np.concatenate([self.begin, begin[~known]])[merged]
            self.end = np.concatenate([self.end, end[~known]])[merged]
            self.pool = pool
        n = (end - begin)[which]
        after = np.cumsum(n)
        gather = np.repeat(begin[which] - (after - n).astype(np.int32), n)
        gather += np.arange(len(gather), dtype=np.int32)
        return pool[gather], np.concatenate([[0], after])[bounds]

    def _encode_new(self, run: pa.Array, starts: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of the words at the given places; plain letters skip the steps that would not change them."""
        offsets = np.frombuffer(run.buffers()[1], np.int64)
        base = offsets[run.offset]
        data = run.buffers()[2][base : offsets[run.offset + len(run)]].to_pybytes()
        next_start = np.append(starts[1:], len(data))
        tokenize, plain = self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch
        ids, ends = array("H"), array("q", [0])
        for a, b in zip(starts[new].tolist(), next_start[new].tolist()):
            word = data[a:b].rstrip(b" \n").decode()
            if match := plain(word):
                stem, tail = match.groups()
                stem = stem.lower()
                if not stem.isascii():
                    stem = stem.encode().decode("latin-1").translate(BYTE_LETTERS)
                for t in tokenize(stem):
                    ids.append(t.id)
                if tail:
                    for t in tokenize(tail):
                        ids.append(t.id)
            else:
                ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            ends.append(len(ids))
        return np.array(ids, np.uint16), np.array(ends, np.int32)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(texts: pa.Array, path: str, run_bytes: int = 1 << 23) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, ends) for runs of about run_bytes of text; ends has each text's end within ids, after a leading 0."""
    encoder = word_encoder(path)
    for first, run in slices(texts, run_bytes):
        yield first, *encoder.encode(run)

"""Packing by exact round trip, and the index against plain BM25."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salestar.llm import packing
from salestar.llm.subwords import default_tokenizer

SCHEMA = "doc_id long, text string, ids string, near int, start int"


def made_up_texts():
    """Texts of three made-up vocabularies, with odd ones."""
    rng = random.Random(3)
    words = {k: [f"{k}{n}" for n in ("ling", "ton", "ber", "wick", "ford", "mere", "dale")] for k in ("ash", "oak", "elm")}
    texts = [" ".join(rng.choices(words[("ash", "oak", "elm")[i % 3]], k=rng.randrange(1, 60))) for i in range(150)]
    return [*texts, texts[0], texts[0], None, "", "long word " * 3000, "é 漢字 \U0001f600"]


@pytest.mark.parametrize("shard_ids", [packing.SHARD_IDS, 500])
def test_every_id_is_in_one_piece(spark, monkeypatch, shard_ids):
    monkeypatch.setattr(packing, "SHARD_IDS", shard_ids)
    texts = made_up_texts()
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), sequence=64, with_ids=True)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = []
        for r in sorted(documents[i], key=lambda r: r["start"]):
            assert r["start"] == len(ids)
            ids += r["ids"]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert {r["doc_tokens"] for r in documents[i]} == {len(ids)}
    joined = {r["sequence_id"]: r["ids"] for r in packing.training_sequences(pieces).collect()}
    for number, parts in sequences.items():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == [sum(r["length"] for r in parts[:k]) for k in range(len(parts))]
        assert joined[number] == [i for r in parts for i in r["ids"]]
    lengths = [len(ids) for ids in joined.values()]
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths) and sum(n < 64 for n in lengths) <= 6 * 8


def test_neighbours_are_the_best_by_plain_scores():
    rng = np.random.default_rng(2)
    documents = [rng.zipf(1.3, rng.integers(5, 40)).clip(0, 300).astype(np.uint16) for _ in range(200)]
    ends = np.cumsum([0, *map(len, documents)])
    seen = Counter(int(t) for d in documents for t in set(d.tolist()))
    rarity = np.zeros(packing.TERMS)
    for t, n in seen.items():
        rarity[t] = math.log(1 + (200 - n + 0.5) / (n + 0.5))
    mean = ends[-1] / 200
    index = packing.Index(np.concatenate(documents), ends, rarity, mean)
    weight = lambda t, d: rarity[t] * (n := d.count(t)) * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(d) / mean))
    plain = [d.tolist() for d in documents]
    unused = np.arange(200) % 5 > 0
    for k in range(0, 200, 5):
        terms = sorted(set(plain[k]), key=lambda t: -weight(t, plain[k]))[: packing.QUERY_TERMS]
        scores = sorted((sum(weight(t, d) for t in terms) for j, d in enumerate(plain) if unused[j]), reverse=True)
        found = [sum(weight(t, plain[j]) for t in terms) for j in index.neighbours(k, unused)]
        assert found == pytest.approx([s for s in scores[: packing.NEIGHBOURS] if s > 0])


def test_windows_hold_documents_that_share_terms(spark):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(made_up_texts()[:150])]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), sequence=128).collect()
    kinds = defaultdict(Counter)
    for r in pieces:
        kinds[r["sequence_id"]][r["doc_id"] % 3] += r["length"]
    main = sum(max(c.values()) for c in kinds.values()) / sum(c.total() for c in kinds.values())
    assert main > 0.8


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0

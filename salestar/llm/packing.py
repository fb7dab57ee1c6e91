"""Pack documents into training sequences next to documents that share their rare terms.

Documents are encoded once and stored, ordered so that those with many common
pairs of ids lie together.  Each task reads its part of that order shard by
shard and builds an inverted index of every shard with BM25 weights, whose
document frequencies come from the whole corpus.  A window is filled with its
first document and then with that document's best unused neighbours.  The last
one is cut where the window ends, and its rest opens the next window, so windows
have no padding.  What remains at a task's end goes into sequences whose lengths
are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.package import ship
from salestar.llm.subwords import default_tokenizer, encode_texts
from salestar.plans.storage import new_table_path, write_table

SEQUENCE = 2048
END_ID = 1
TERMS = 1 << 16
SHARD_IDS, SHARD_DOCUMENTS = 1 << 22, 1 << 16
QUERY_TERMS, NEIGHBOURS = 16, 8
K1, B = 1.2, 0.75
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, near and ids (16 bits each, with the end id); documents with like pairs of ids tend to share `near`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in encode_texts(batch.column(1), tokenizer):
                ids = np.insert(ids, ends[1:], END_ID)
                ends = ends + np.arange(len(ends))
                pairs = ids.astype(np.uint32) << 16
                pairs[:-1] |= ids[1:]
                pairs *= np.uint32(2654435761)
                pairs[ends[1:] - 1] = 0xFFFFFFFF
                near = np.minimum.reduceat(pairs, ends[:-1]).astype(np.int64)
                offsets = pa.py_buffer((ends * 2).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(near), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(near)), pa.array(near), packed], names=["doc_id", "near", "ids"])

    return documents.mapInArrow(encode, "doc_id long, near long, ids binary")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(doc_id, ids, ends) of runs of documents that one index holds; a longer document has its own."""
    for batch in batches:
        packed = batch.column("ids")
        offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1] // 2
        first = 0
        while first < len(packed):
            last = int(np.searchsorted(offsets, offsets[first] + SHARD_IDS, "right")) - 1
            last = min(max(last, first + 1), len(packed), first + SHARD_DOCUMENTS)
            ids = np.frombuffer(packed.buffers()[2], np.uint16)[offsets[first] : offsets[last]]
            yield batch.column("doc_id").slice(first, last - first), ids, offsets[first : last + 1] - offsets[first]
            first = last


def _term_counts(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of occurrences, in order of document and term."""
    keys = np.repeat(np.arange(len(ends) - 1, dtype=np.uint32) << 16, np.diff(ends)) | ids
    keys.sort()
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at] >> 16, keys[at] & 0xFFFF, np.diff(np.append(at, len(keys)))


def document_frequencies(encoded: DataFrame) -> np.ndarray:
    """In how many documents each term occurs; at most TERMS numbers, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS, np.int64)
        for _, ids, ends in _shards(batches):
            seen += np.bincount(_term_counts(ids, ends)[1], minlength=TERMS)
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], names=["term", "n"])

    table = encoded.select("doc_id", "ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(TERMS, np.int64)
    result[table["term"].to_numpy()] = table["n"].to_numpy()
    return result


class Index:
    """BM25 weights of a shard's terms, by document and as an inverted index by term."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, rarity: np.ndarray, mean_length: float):
        doc, term, n = _term_counts(ids, ends)
        self.size = len(ends) - 1
        length = np.diff(ends)[doc] / mean_length
        weight = rarity[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * length))
        self.terms, self.weights = term, weight
        self.of_document = np.searchsorted(doc, np.arange(self.size + 1))
        order = np.argsort(term.astype(np.uint16), kind="stable")
        self.documents, self.listed = doc[order].astype(np.int64), weight[order]
        self.of_term = np.append(0, np.cumsum(np.bincount(term, minlength=TERMS)))

    def neighbours(self, document: int, unused: np.ndarray) -> np.ndarray:
        """The best unused documents for the document's weightiest terms, at most NEIGHBOURS of them."""
        own = slice(self.of_document[document], self.of_document[document + 1])
        terms = self.terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.weights[own], QUERY_TERMS)[:QUERY_TERMS]]
        lists = [slice(a, b) for a, b in zip(self.of_term[terms].tolist(), self.of_term[terms + 1].tolist())]
        found, weights = (np.concatenate([x[p] for p in lists]) for x in (self.documents, self.listed))
        scores = np.bincount(found, weights, self.size) * unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if self.size > NEIGHBOURS else np.arange(self.size)
        best = best[np.argsort(-scores[best], kind="stable")]
        return best[scores[best] > 0]

    def order(self, lengths: np.ndarray, at: int, sequence: int) -> list[int]:
        """All documents in the order in which they fill windows, the first of which holds `at` ids already."""
        lengths, unused = lengths.tolist(), np.ones(self.size, bool)
        order: list[int] = []
        following = 0
        while len(order) < self.size:
            if not order or at % sequence == 0:
                while not unused[following]:
                    following += 1
                seed = following
                order.append(seed)
                unused[seed] = False
                at += lengths[seed]
            else:
                seed = order[-1]
            end = -(-at // sequence) * sequence
            while at < end and len(order) < self.size:
                found = self.neighbours(seed, unused).tolist()
                if not found:
                    while not unused[following]:
                        following += 1
                    found = [following]
                for document in found:
                    order.append(document)
                    unused[document] = False
                    at += lengths[document]
                    if at >= end:
                        break
        return order


class Stream:
    """A task's documents laid end to end and cut into sequences; an open window waits for more."""

    def __init__(self, task: int, sequence: int, with_ids: bool):
        self.next_sequence, self.sequence, self.with_ids = task << 33, sequence, with_ids
        self.ids = np.empty(0, np.uint16)
        # Per document in the open window: its id, the number of its ids before the window, and of all of them.
        self.documents, self.before, self.totals = pa.array([], pa.int64()), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ends = np.empty(0, np.int64)

    def add(self, documents: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ends = np.append(self.ends, len(self.ids) + np.cumsum(lengths))
        self.ids = np.append(self.ids, ids)
        self.documents = pa.concat_arrays([self.documents, documents])
        self.before, self.totals = np.append(self.before, np.zeros(len(lengths), np.int64)), np.append(self.totals, lengths)

    def cut(self, finish: bool = False) -> pa.RecordBatch:
        """The pieces of all full windows; with finish, the rest is cut into powers of two."""
        whole = len(self.ids) // self.sequence * self.sequence
        cuts = np.arange(0, whole + 1, self.sequence)
        if finish:
            rest = len(self.ids) - whole
            cuts = np.append(cuts, whole + np.cumsum([1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1], dtype=np.int64))
            whole = len(self.ids)
        bounds = np.union1d(cuts, self.ends[self.ends < whole])
        a, b = bounds[:-1], bounds[1:]
        of = np.searchsorted(self.ends, a, "right")
        starts = np.append(0, self.ends[:-1])
        window = np.searchsorted(cuts, a, "right") - 1
        wide = self.ids[:whole].astype("<u4")
        sums = [zlib.crc32(wide[i:j]) for i, j in zip(a.tolist(), b.tolist())]
        columns = [a - starts[of] + self.before[of], b - a, np.array(sums, np.int64), self.totals[of], self.next_sequence + window, a - cuts[window]]
        columns = [self.documents.take(pa.array(of)), *map(pa.array, columns)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if self.with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(wide.view(np.int32))))
            names.append("ids")
        self._keep_from(whole, starts)
        self.next_sequence += len(cuts) - 1
        return pa.RecordBatch.from_arrays(columns, names=names)

    def _keep_from(self, whole: int, starts: np.ndarray) -> None:
        kept = np.searchsorted(self.ends, whole, "right")
        self.before = self.before[kept:] + np.maximum(whole - starts[kept:], 0)
        self.documents, self.totals, self.ends, self.ids = self.documents[kept:], self.totals[kept:], self.ends[kept:] - whole, self.ids[whole:].copy()


def pack_documents(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, sequence: int = SEQUENCE, with_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Every id of every document lies in one piece; start counts the document's ids
    before it and offset those before it in its sequence.  Sequences hold
    `sequence` ids, a power of two, or a smaller power of two.  NULL texts count as
    empty and have the end id alone.  Rows with repeated or NULL ids are documents
    of their own.  with_ids adds the pieces' ids as an array.
    """
    spark = documents.sparkSession
    ship(spark)
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    encoded = write_table(_encoded(source, tokenizer or default_tokenizer()), new_table_path(spark, "encoded_documents"))
    size = encoded.agg(F.count("near").alias("n"), F.sum(F.octet_length("ids") / 2).alias("ids")).first()
    seen = document_frequencies(encoded)
    rarity = np.log1p((size["n"] - seen + 0.5) / (seen + 0.5))
    mean_length = (size["ids"] or 1) / max(1, size["n"])
    shared = spark.sparkContext.broadcast(rarity)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = Stream(TaskContext.get().partitionId(), sequence, with_ids)
        for documents, ids, ends in _shards(batches):
            lengths = np.diff(ends)
            order = np.array(Index(ids, ends, shared.value, mean_length).order(lengths, len(stream.ids), sequence))
            parts = np.split(ids, ends[1:-1])
            stream.add(documents.take(pa.array(order)), np.concatenate([parts[k] for k in order]), lengths[order])
            yield stream.cut()
        yield stream.cut(finish=True)

    nearby = encoded.repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id", "ids")
    return nearby.select("doc_id", "ids").mapInArrow(pack, PIECE + ", ids array<int>" * with_ids)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids of every sequence, from pieces made with their ids; a sequence bounds each group."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

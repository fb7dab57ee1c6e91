"""Find benchmark passages in training documents with a positional inverted index.

The index is split by document: each segment holds, for a run of documents, the
positions of every term that the benchmark uses.  Segments are stored as a
table, one row each.  A search starts from the rarest term of each benchmark
window within the segment and intersects its positions, shifted by the term's
offset, with those of the next rarest, so most windows end after one step.  The
corpus is never shuffled.  Benchmark items are searched in blocks of bounded
size, each shipped to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.llm.package import ship
from salestar.llm.words import hash_words, slices
from salestar.plans.storage import new_table_path, write_table

WINDOW = 13
GAP = 64
SLACK = 1
BLOCK_WORDS = 1_000_000
POSITION_BITS = np.uint64(36)

MATCHES = "segment long, ordinal int, item string, start int, length int, exact boolean"


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[dict]:
    """Blocks of up to BLOCK_WORDS benchmark words: item names, and term windows by length."""
    items: list[str] = []
    windows: dict[int, list[tuple[int, np.ndarray]]] = {}
    words = 0
    for row in benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).toLocalIterator():
        hashes, _ = hash_words(pa.array([row["text"] or ""], pa.large_string()))
        if not len(hashes):
            continue
        length = min(window, len(hashes))
        windows.setdefault(length, []).append((len(items), np.lib.stride_tricks.sliding_window_view(hashes, length)))
        items.append(row["item"] or "")
        words += len(hashes)
        if words >= BLOCK_WORDS:
            yield _block(items, windows)
            items, windows, words = [], {}, 0
    if items:
        yield _block(items, windows)


def _block(items: list[str], windows: dict) -> dict:
    by_length = {
        n: (np.concatenate([np.full(len(w), i) for i, w in found]), np.concatenate([w for _, w in found]))
        for n, found in windows.items()
    }
    terms = np.unique(np.concatenate([w.ravel() for _, w in by_length.values()]))
    return {"items": items, "terms": terms, "windows": {n: (i, np.searchsorted(terms, w)) for n, (i, w) in by_length.items()}}


def build_index(documents: DataFrame, terms: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments of the positional index over the given sorted term hashes.

    Columns: segment, ids and first_position of its documents, n_words of each,
    and postings, the sorted 64-bit keys term * 2^36 + position.  Documents are
    set GAP positions apart, so no phrase runs from one into the next, and the
    first stands GAP positions in, so a match may begin before it.
    """
    spark = documents.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(terms)
    id_type = documents.schema[doc_id].dataType
    schema = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("first_position", T.BinaryType()),
            T.StructField("n_words", T.ArrayType(T.LongType())),
            T.StructField("postings", T.BinaryType()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[known >> np.uint64(44)] = True
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, run in slices(batch.column(1)):
                hashes, ends = hash_words(run)
                counts = np.diff(ends)
                first_position = ends[:-1] + GAP * np.arange(1, len(run) + 1)
                at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
                place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                true = known[place] == hashes[at]
                at, place = at[true], place[true]
                position = at + GAP * np.searchsorted(ends, at, side="right")
                keys = np.sort((place.astype(np.uint64) << POSITION_BITS) | position.astype(np.uint64))
                ids = batch.column(0).slice(first, len(run))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.array([first_position.astype(np.int64).tobytes()], pa.binary()),
                        pa.array([counts.tolist()], pa.list_(pa.int64())),
                        pa.array([keys.tobytes()], pa.binary()),
                    ],
                    names=schema.names,
                )
                number += 1

    index = documents.select(F.col(doc_id), F.col(text)).mapInArrow(segments, schema)
    return write_table(index, new_table_path(spark, "word_positions"))


def _within(keys: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Whether keys holds a value from wanted - slack to wanted + slack."""
    place = np.searchsorted(keys, wanted - np.uint64(slack))
    return keys[np.minimum(place, len(keys) - 1)] - (wanted - np.uint64(slack)) <= np.uint64(2 * slack)


def intersect(keys: np.ndarray, windows: np.ndarray, n_terms: int, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of every place where the terms of a window stand in order.

    With slack, each term may stand up to that many words from its place, so a
    start may lie as many words before the text.
    """
    bounds = np.searchsorted(keys, np.arange(n_terms + 1, dtype=np.uint64) << POSITION_BITS)
    sizes = np.diff(bounds)[windows]
    live = np.flatnonzero(sizes.min(axis=1) > 0)
    order = np.argsort(sizes[live], axis=1, kind="stable")
    rarest = windows[live, order[:, 0]]
    many = bounds[rarest + 1] - bounds[rarest]
    which = np.repeat(np.arange(len(live)), many)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
    position = (keys[bounds[rarest][which] + nth] & np.uint64((1 << 36) - 1)).astype(np.int64)
    start = position - order[which, 0]
    which, start = which[start >= slack], start[start >= slack]
    for rank in range(1, windows.shape[1]):
        if not len(which):
            break
        offset = order[which, rank]
        term = windows[live[which], offset].astype(np.uint64)
        held = _within(keys, (term << POSITION_BITS) | (start + offset).astype(np.uint64), slack)
        which, start = which[held], start[held]
    return live[which], start


def search(index: DataFrame, block: dict, slack: int = 0) -> DataFrame:
    """Every match of the block's windows: segment, ordinal of the document, item, start, length, exact.

    With slack over 0, and below GAP, proximity matches are added with exact = false.
    """
    shared = index.sparkSession.sparkContext.broadcast(block)
    schema = T.StructType.fromDDL(MATCHES)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["postings"], np.uint64)
                first = np.frombuffer(row["first_position"], np.int64)
                if not len(keys):
                    continue
                for length, (items, windows) in block["windows"].items():
                    for allowed in {0, slack}:
                        window, start = intersect(keys, windows, len(block["terms"]), allowed)
                        ordinal = np.searchsorted(first, start + allowed, side="right") - 1
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(start), row["segment"]), pa.int64()),
                                pa.array(ordinal, pa.int32()),
                                pa.array([block["items"][i] for i in items[window]], pa.string()),
                                pa.array(np.maximum(start - first[ordinal], 0), pa.int32()),
                                pa.array(np.full(len(start), length), pa.int32()),
                                pa.array(np.full(len(start), allowed == 0), pa.bool_()),
                            ],
                            names=schema.names,
                        )

    return index.select("segment", "first_position", "postings").mapInArrow(matches, schema)


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW,
    slack: int = 0,
) -> DataFrame:
    """Per document: its id, n_words, n_hit, `items` and `near_items`.

    n_hit counts the words that lie inside an exact match of `window` benchmark
    words in a row; an item of fewer words is one window.  near_items lists the
    other items, matched only when words may be shifted by up to `slack` places.  NULL and empty texts have no
    words.  Repeated documents and items are each searched; without benchmark
    words nothing is hit.
    """
    spark = documents.sparkSession
    found = None
    for block in benchmark_blocks(benchmark, item_id, text, window):
        index = build_index(documents, block["terms"], doc_id, text)
        part = write_table(search(index, block, slack), new_table_path(spark, "benchmark_matches"))
        found = part if found is None else found.unionByName(part)
        listed = index
    if found is None:
        listed = build_index(documents, np.zeros(1, np.uint64), doc_id, text)
        found = spark.createDataFrame([], MATCHES)
    words = F.flatten(F.collect_list(F.when(F.col("exact"), F.sequence("start", F.expr("start + length - 1")))))
    hits = found.groupBy("segment", "ordinal").agg(
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item")))).alias("near_items"),
    )
    every = listed.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("ordinal", "document"))
    none = F.expr("CAST(array() AS array<string>)")
    return every.join(hits, ["segment", "ordinal"], "left").select(
        F.col("document.ids").alias(doc_id),
        F.col("document.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near_items", "items"), none).alias("near_items"),
    )


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the words, and at least one, come from the benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words that repeat benchmark passages, the items concerned, and those found with a word added or left out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_benchmark_text(documents, benchmark, slack=SLACK).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "near_items",
    )

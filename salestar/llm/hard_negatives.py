"""Mine hard negatives: vectors of another label that score close below an anchor's positives.

Scores are inner products of vectors whose components were scaled to integers,
so they are exact.  The vectors are kept sorted by length; each batch of them is
a bucket with a sorted list of the values of every coordinate.  A score that an
anchor still needs limits the angle to its partners, and so the values that
they can have in the anchor's largest coordinates.  Those ranges are cut out of
the sorted lists and intersected, and what remains is scored exactly.  Where the
ranges hold much of a bucket, the bucket is scored by one matrix product.

Anchors travel to the data in rounds of bounded size.  A first look at a small
part of the vectors gives each anchor a score to beat, so that tasks send back
little more than the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.package import ship
from salestar.plans.storage import new_table_path, write_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Shares of the positive's score, in percent, between which a negative counts as hard.
LEAST_SHARE, MOST_SHARE = 50, 95
ROUND_ANCHORS = 50_000
FOCUS = 4
FIRST_LOOK = 64
# A range that holds more of a bucket than this is no shorter way than scoring the whole bucket.
WIDE = 0.25
# Products of shorter vectors are exact in double precision.
LONGEST_SQUARED = 1 << 52


class Bucket:
    """Vectors of similar length with a sorted list of the unit vectors' values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, needed: np.ndarray) -> Iterator[tuple[int, np.ndarray | None]]:
        """(anchor, rows that may reach the needed score); rows are None where all may, and anchors that none can reach are left out."""
        lengths = np.linalg.norm(anchors, axis=1)
        most = lengths * self.longest
        cosine = np.where((needed > 0) & (most > 0), needed / np.maximum(most, 1e-300), -1.0)
        unit = anchors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        own, reach = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(own + reach, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - reach, 0)) + 1e-9
        first, last = np.empty((2, *focus.shape), np.int64)
        for c in np.unique(focus):
            at = focus == c
            first[at] = np.searchsorted(self.lists[:, c], low[at], "left")
            last[at] = np.searchsorted(self.lists[:, c], high[at], "right")
        narrowest = np.argmin(last - first, axis=1)
        for a in np.flatnonzero(cosine <= 1 + 1e-9):
            k = narrowest[a]
            if last[a, k] - first[a, k] > WIDE * len(self.ids):
                yield a, None
                continue
            rows = self.order[first[a, k] : last[a, k], focus[a, k]]
            values = self.unit[rows[:, None], focus[a]]
            yield a, rows[((values >= low[a]) & (values <= high[a])).all(axis=1)]


class Search:
    """For each anchor, the best `keep` rows in each of its score ranges, of its own label or of others."""

    def __init__(self, ids, labels, vectors, low, high, keep: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.keep, self.same_label = low, high, keep, same_label

    def start(self) -> None:
        self.scores = np.full((*self.low.shape, self.keep), -np.inf)
        self.found = np.zeros(self.scores.shape, np.int64)

    def add(self, bucket: Bucket) -> None:
        """Look through a bucket; rows that tie with the last one held are compared by id."""
        low = np.maximum(self.low, self.scores[:, :, -1])
        needed = low.min(axis=1)
        whole = []
        for a, rows in bucket.candidates(self.vectors, needed):
            if rows is None:
                whole.append(a)
            elif len(rows):
                self._take(a, low[a], bucket, rows, bucket.vectors[rows] @ self.vectors[a])
        for part in (whole[i : i + 256] for i in range(0, len(whole), 256)):
            scores = self.vectors[part] @ bucket.vectors.T
            for a, own in zip(part, scores):
                rows = np.flatnonzero(own >= needed[a])
                self._take(a, low[a], bucket, rows, own[rows])

    def _take(self, a: int, low: np.ndarray, bucket: Bucket, rows: np.ndarray, scores: np.ndarray) -> None:
        fits = ((bucket.labels[rows] == self.labels[a]) == self.same_label) & (bucket.ids[rows] != self.ids[a])
        rows, scores = rows[fits], scores[fits]
        for j in range(len(low)):
            inside = np.flatnonzero((scores >= low[j]) & (scores <= self.high[a, j]))
            if len(inside) > self.keep:
                inside = inside[scores[inside] >= np.partition(scores[inside], -self.keep)[-self.keep]]
            if len(inside):
                s = np.append(self.scores[a, j], scores[inside])
                i = np.append(self.found[a, j], bucket.ids[rows[inside]])
                best = np.lexsort((i, -s))[: self.keep]
                self.scores[a, j], self.found[a, j] = s[best], i[best]

    def result(self) -> pa.RecordBatch:
        a, j, k = np.nonzero(self.scores > -np.inf)
        columns = [a, j, self.found[a, j, k], self.scores[a, j, k].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["anchor", "range", "id", "score"])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
    result = np.zeros((len(vectors), width))
    result[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return result


def _run(rows: DataFrame, search: Search) -> DataFrame:
    """anchor, range, rank, id and score of the best rows over all tasks."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    width = search.vectors.shape[1]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        search.start()
        for batch in batches:
            if len(batch):
                search.add(Bucket(*(batch.column(c).to_numpy() for c in range(2)), _matrix(batch.column(2), width)))
        yield search.result()

    found = rows.select("id", "label", "v").mapInArrow(look, "anchor long, range long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= search.keep)


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """As _run, with a score to beat from a part of the rows; ties with it still count."""
    some = _run(rows.filter(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), search).filter(F.col("rank") == search.keep).toArrow()
    at = some["anchor"].to_numpy(), some["range"].to_numpy()
    search.low[at] = np.maximum(search.low[at], some["score"].to_numpy())
    return _run(rows, search)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", round_anchors: int = ROUND_ANCHORS
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the POSITIVES best other rows of its label, and a
    positive's negatives the NEGATIVES best rows of other labels that score from
    LEAST_SHARE to MOST_SHARE percent of it; equal scores go by the lower id.
    Components are scaled by SCALE and rounded down.  Rows without id, label or
    vector take no part, nor do vectors with missing or non-finite components or
    too long for exact scores.  Short vectors are filled up with zeros.  Repeated
    ids count as rows of their own but do not pair with each other.
    """
    spark = vectors.sparkSession
    ship(spark)
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 50)))
    usable = vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), is_anchor.alias("is_anchor"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("v")
    )
    squared = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    usable = usable.withColumn("length", squared).filter(F.col("length") < float(LONGEST_SQUARED))
    rows = usable.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    rows = write_table(rows, new_table_path(spark, "scaled_vectors"))
    anchors = rows.filter("is_anchor")
    n, width = anchors.count(), rows.agg(F.max(F.size("v"))).first()[0] or 0
    rounds = max(1, -(-n // round_anchors))
    paths = [new_table_path(spark, "hard_negatives") for _ in range(rounds)]
    for r, path in enumerate(paths):
        write_table(_negatives_of(rows, anchors.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == r), width), path)
    return spark.read.parquet(*paths)


def _negatives_of(rows: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    spark = rows.sparkSession
    held = anchors.select("id", "label", "v").toArrow().combine_chunks()
    ids, labels = (held[c].to_numpy() for c in ("id", "label"))
    matrix = _matrix(held["v"].combine_chunks(), width) if len(ids) else np.zeros((0, width))
    unbounded = np.full((len(ids), 1), np.inf)
    found = _best(rows, Search(ids, labels, matrix, -unbounded, unbounded, POSITIVES, same_label=True))
    positives = found.select("anchor", F.col("rank").cast("long").alias("rank"), "id", "score").toArrow()
    a, j, score = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1, positives["score"].to_numpy()
    low, high = np.full((len(ids), POSITIVES), np.inf), np.full((len(ids), POSITIVES), -np.inf)
    low[a, j], high[a, j] = -(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100
    negatives = _best(rows, Search(ids, labels, matrix, low, high, NEGATIVES, same_label=False))
    pairs = pa.table([positives["anchor"], pa.array(j), pa.array(ids[a]), positives["id"], positives["score"]], names=["anchor", "range", "anchor_id", "positive_id", "positive_score"])
    return negatives.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Link near-duplicate embeddings with inverted lists and product quantisation.

Coarse centroids split the vectors into inverted lists; within a list, each
vector is stored as codes of its residual's subspaces.  A vector probes every
list whose border it is close enough to for a neighbour to lie beyond.  In a
list, look-up tables give the distance from the vector to each code.  The code's
own error, stored with it, turns that into a lower bound, so no true neighbour
is ruled out by quantisation; the rest are ranked by exact cosine.  Equal
vectors are handled once and weighted by their number.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.package import ship
from salestar.operators.graph import connected_components
from salestar.plans.storage import new_table_path, write_table

COSINE = 0.9
FIT_VECTORS = 20_000
LIST_SIZE = 400
SUBSPACES, CODES = 8, 64
BLOCK = 4096
# Most numbers in one array that compares vectors with all centroids, and most rows handed on at once.
MOST_NUMBERS, MOST_ROWS = 1 << 21, 1 << 13
# Standard deviations by which the step to a neighbour may lean towards another list.  With 2, the
# lists probed hold 99.99 % of the neighbours at a cosine of 0.9, and more of the closer ones.
REACH = 2.0


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centers.T - (centers**2).sum(axis=1) / 2, axis=1)


def k_means(x: np.ndarray, k: int, steps: int = 8, seed: int = 3) -> np.ndarray:
    """k centers of the rows of x, fewer when x has fewer rows."""
    centers = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        own = _nearest(x, centers)
        n = np.bincount(own, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, own, x)
        centers[n > 0] = sums[n > 0] / n[n > 0, None]
    return centers


class VectorIndex:
    """Coarse centroids and subspace codebooks fitted to unit vectors."""

    def __init__(self, sample: np.ndarray, total: int, cosine: float):
        self.cosine = cosine
        self.centers = k_means(sample, max(1, min(len(sample) // 8, total // LIST_SIZE)))
        residual = sample - self.centers[_nearest(sample, self.centers)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(residual[:, p], CODES) for p in self.parts]

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Own list of each vector, and whether it reaches into each list."""
        pull = x @ self.centers.T - (self.centers**2).sum(axis=1) / 2
        own = np.argmax(pull, axis=1)
        apart = self.apart[own]
        step = np.sqrt(2 - 2 * self.cosine) * min(1.0, REACH / np.sqrt(x.shape[1]))
        return own, pull[np.arange(len(x)), own][:, None] - pull <= step * apart + 1e-6

    def steps(self, rows: int) -> list[slice]:
        """Slices of so many rows that comparing one with all centroids takes bounded memory."""
        size = max(1, MOST_NUMBERS // len(self.centers))
        return [slice(first, first + size) for first in range(0, rows, size)]

    @cached_property
    def apart(self) -> np.ndarray:
        norms = (self.centers**2).sum(axis=1)
        return np.sqrt(np.maximum(norms[:, None] + norms - 2 * self.centers @ self.centers.T, 0))

    def encode(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each vector is from what its codes stand for."""
        residual = x - self.centers[own]
        codes = np.stack([_nearest(residual[:, p], b) for p, b in zip(self.parts, self.books)], axis=1)
        error = sum(((residual[:, p] - b[codes[:, k]]) ** 2).sum(axis=1) for k, (p, b) in enumerate(zip(self.parts, self.books)))
        return codes, np.sqrt(error)

    def distances(self, queries: np.ndarray, center: int, codes: np.ndarray) -> np.ndarray:
        """Distance from each query to each code of a list, summed from look-up tables."""
        residual = queries - self.centers[center]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for k, (p, book) in enumerate(zip(self.parts, self.books)):
            table = ((residual[:, None, p] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks() if isinstance(vectors, list) else vectors.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links and component_id of every vector.

    n_links counts the other vectors at a cosine of at least `cosine`, and
    component_id is the least id reachable over links.  NULL, empty and zero vectors
    and those with NULL or non-finite components link with nothing; so do vectors
    of different lengths.  The index is fitted to a sample of at most about
    FIT_VECTORS vectors and holds every vector.
    """
    spark = vectors.sparkSession
    ship(spark)
    # Single-precision components stay as they are while they are moved; cosines are computed in double precision.
    single = vectors.schema[embedding].dataType.simpleString() == "array<float>"
    source = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast(f"array<{'float' if single else 'double'}>").alias("v"))
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = source.filter(F.coalesce(finite, F.lit(False)))
    distinct = usable.groupBy("v").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    distinct = write_table(distinct.withColumn("size", F.size("v")), new_table_path(spark, "distinct_vectors"))
    found = None
    for row in distinct.groupBy("size").count().orderBy("size").collect():
        part = _links(distinct.filter(F.col("size") == row["size"]), row["count"], cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return source.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = write_table(found, new_table_path(spark, "vector_links"))
    counts = found.groupBy("id").agg(F.sum("n").alias("linked"))
    groups = connected_components(found.filter("id != other"), "id", "other").withColumnRenamed("node", "id")
    classes = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return source.join(classes, "v", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _links(distinct: DataFrame, total: int, cosine: float) -> DataFrame:
    """Rows (id, other, n): other is linked to id, and n vectors are counted for id.

    Each list is dealt into blocks, and the vectors that probe it likewise, so a
    group holds at most about BLOCK of each.  Links are counted as they are found,
    so a group of near copies takes no more memory than other vectors.
    """
    spark = distinct.sparkSession
    share = min(1.0, FIT_VECTORS / total)
    drawn = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(share * 1_000_000)).select("v").toArrow()
    if not len(drawn):
        drawn = distinct.select("v").limit(1).toArrow()
    shared = spark.sparkContext.broadcast(VectorIndex(_unit(_matrix(drawn["v"])).astype(np.float32), total, cosine))
    kind, vector = (distinct.schema[c].dataType.simpleString() for c in ("id", "v"))

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _unit(_matrix(pa.chunked_array([batch.column(1)]))).astype(np.float32)
            for s in shared.value.steps(len(x)):
                own, reach = shared.value.probes(x[s])
                rows, centers = np.nonzero(reach)
                for first in range(0, len(rows), MOST_ROWS):
                    row, center = rows[first : first + MOST_ROWS], centers[first : first + MOST_ROWS]
                    columns = [batch.column(c).take(pa.array(row + s.start)) for c in (0, 2, 1)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(center), pa.array(own[row] == center)], names=["id", "copies", "v", "list", "member"])

    placed = distinct.select("id", "v", "copies").mapInArrow(place, f"id {kind}, copies long, v {vector}, list long, member boolean")
    placed = write_table(placed, new_table_path(spark, "vector_lists"))
    sizes = placed.groupBy("list").agg(F.ceil(F.count_if("member") / BLOCK).alias("held"), F.ceil(F.count("id") / BLOCK).alias("asking"))
    placed = placed.join(sizes.filter("held > 0"), "list")
    held = placed.filter("member").select(
        "*", F.pmod(F.hash("id"), "held").alias("a"), F.explode(F.expr("sequence(0, asking - 1)")).alias("b"), F.lit(False).alias("asks")
    )
    asking = placed.select(
        "*", F.explode(F.expr("sequence(0, held - 1)")).alias("a"), F.pmod(F.hash("id"), "asking").alias("b"), F.lit(True).alias("asks")
    )

    links = held.unionByName(asking).groupBy("list", "a", "b").applyInArrow(lambda group: links_in_list(shared.value, group), f"id {kind}, other {kind}, n long")
    return links


def links_in_list(index: VectorIndex, group: pa.Table) -> pa.Table:
    """Links between the members of a list and the vectors that probe it: a count per vector, and one link that joins it to its group."""
    asks = group["asks"].to_numpy()
    x, copies, ids = _unit(_matrix(group["v"])), group["copies"].to_numpy(), group["id"].combine_chunks()
    q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
    center = group["list"][0].as_py()
    total, linked, label = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), np.arange(len(ids))
    if len(q) and len(m):
        codes, error = index.encode(x[m].astype(np.float32), np.full(len(m), center))
        apart = np.sqrt(2 - 2 * index.cosine)
        homes = np.concatenate([index.probes(x[q[s]].astype(np.float32))[0] for s in index.steps(len(q))])
        reach = np.concatenate([index.probes(x[m[s]].astype(np.float32))[1] for s in index.steps(len(m))])
        number = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        for first in range(0, len(q), 256):
            rows = q[first : first + 256]
            i, j = np.nonzero(index.distances(x[rows].astype(np.float32), center, codes) <= apart + error + 1e-3)
            keep = np.zeros(len(i), bool)
            for part in range(0, len(i), 1 << 16):
                s = slice(part, part + (1 << 16))
                keep[s] = (x[rows[i[s]]] * x[m[j[s]]]).sum(axis=1) >= index.cosine
            i, j = i[keep], j[keep]
            a, b = rows[i], m[j]
            other = number[a] != number[b]
            one_way = ~reach[j, homes[first + i]]
            np.add.at(total, a, copies[b] * other)
            np.add.at(total, b, copies[a] * (other & one_way))
            linked[a] = linked[b] = True
            label = _joined(label, a, b)
    touched = np.flatnonzero(linked)
    own, least = ids.take(pa.array(touched)), ids.take(pa.array(label[touched]))
    return pa.table({"id": own, "other": least, "n": pa.array(total[touched])})


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each row's group, once links from a to b join the groups in label."""
    a, b = label[a], label[b]
    apart = a != b
    a, b = a[apart], b[apart]
    while len(a):
        least = np.minimum(a, b)
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return label


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """vec_id, n_links, component_id and kept of every embedding; the first of each component is kept."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))

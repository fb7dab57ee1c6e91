"""Group near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its five-word shingles.  Improved consistent
weighted sampling draws from each set samples that two documents share with a
probability equal to their weighted Jaccard similarity.  Samples are banded;
documents that agree on a band are candidates, and the similarity is then
computed exactly from their texts.  Exact copies share one representative from
the start.  In each bucket, members are first compared with two pivots, which
joins large families of copies at the cost of two comparisons each.  Where this
leaves a bucket in several groups, its members are compared across the groups
within tasks, in blocks, and only links are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.package import ship
from salestar.llm.words import hash_words, mix, slices
from salestar.operators.graph import connected_components
from salestar.plans.storage import new_table_path, write_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 20, 5
FREQUENCY_BITS = 18
SHINGLE_BITS = np.uint64(44)
DRAWS = 1 << 16
BLOCK = 512


def shingles(run: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of a run of texts, each distinct shingle of a text once.

    A text of fewer than five words, but not none, has one shingle of them all.
    """
    words, bounds = hash_words(run)
    count = np.diff(bounds)
    n = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(run)), n)
    at = np.repeat(bounds[:-1] - (np.cumsum(n) - n), n) + np.arange(len(text))
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    combined = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < bounds[text + 1]
        combined = mix(combined + np.where(inside, padded[at + k], np.uint64(k + 1)))
    keys = (text.astype(np.uint64) << SHINGLE_BITS) | (combined >> (np.uint64(64) - SHINGLE_BITS))
    keys, times = np.unique(keys, return_counts=True)
    return (keys >> SHINGLE_BITS).astype(np.int64), keys & ((np.uint64(1) << SHINGLE_BITS) - np.uint64(1)), times


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> (SHINGLE_BITS - np.uint64(FREQUENCY_BITS))).astype(np.int64)


def shingle_weights(documents: DataFrame, text: str) -> np.ndarray:
    """A weight between 1 and 2 per hashed shingle, higher for shingles that fewer documents hold.

    The inverse document frequency is scaled by its largest value, so even a
    shingle that a third of all documents share keeps about half the weight of a
    unique one and large groups of copies are still recognised.  Frequencies
    cover all documents; their table has a fixed size and partitions are summed
    on the workers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << FREQUENCY_BITS) + 1, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for _, run in slices(batch.column(0)):
                total[:-1] += np.bincount(_bucket(shingles(run)[1]), minlength=1 << FREQUENCY_BITS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    parts = documents.select(text).mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r["counts"], np.int64))
    total = parts.treeAggregate(np.zeros((1 << FREQUENCY_BITS) + 1, np.int64), lambda a, b: a + b, lambda a, b: a + b)
    n = total[-1]
    rarity = np.log((n + 1) / (np.minimum(total[:-1], n) + 1)) / np.log(n + 2)
    return (1 + rarity).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Gamma and uniform variates that shingles look up by hash, and one odd multiplier per sample."""
    rng = np.random.default_rng(5)
    r, c = rng.gamma(2, 1, (2, DRAWS)).astype(np.float32)
    beta = rng.random(DRAWS, dtype=np.float32)
    odd = rng.integers(1, 1 << 63, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return r, 1 / r, np.log(c), beta, odd


def weighted_samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """Band hashes (texts x BANDS) of consistent weighted samples; rows of texts without shingles are 0.

    Per sample, a shingle of weight S scores ln c - r (t - beta + 1) with
    t = floor(ln S / r + beta), and the least score of a text identifies the
    shingle drawn together with its t.
    """
    r, inverse, log_c, beta, odd = _draws()
    present, first = np.unique(text, return_index=True)
    bands = np.zeros((n_texts, BANDS), np.int64)
    if not len(present):
        return bands
    log_weight = np.log(weight).astype(np.float32)
    spread = mix(shingle)
    band = np.zeros(len(present), np.uint64)
    for k in range(BANDS * BAND_SAMPLES):
        at = ((spread * odd[k]) >> np.uint64(48)).astype(np.int64)
        shift = beta[at]
        score = np.floor(log_weight * inverse[at] + shift)
        score -= shift
        score += 1
        score *= r[at]
        np.subtract(log_c[at], score, out=score)
        drawn = np.minimum.reduceat(score, first).view(np.uint32)
        band = mix(band + drawn + np.uint64(k + 1))
        if k % BAND_SAMPLES == BAND_SAMPLES - 1:
            bands[present, k // BAND_SAMPLES] = band.view(np.int64)
            band = np.zeros(len(present), np.uint64)
    return bands


def _sketches(documents: DataFrame, text: str, shared) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch.column(2)):
                owner, shingle, times = shingles(run)
                bands = weighted_samples(owner, shingle, times * shared.value[_bucket(shingle)], len(run))
                known = np.repeat(bands.any(axis=1), BANDS)
                ends = np.concatenate([[0], np.cumsum(known.reshape(-1, BANDS).sum(axis=1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()[known]))
                rows = [batch.column(k).slice(first, len(run)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*rows, lists], names=["id", "digest", "bands"])

    id_type = documents.schema["id"].dataType.simpleString()
    columns = documents.select("id", F.md5(F.coalesce(text, F.lit(""))).alias("digest"), text)
    return columns.mapInArrow(sketch, f"id {id_type}, digest string, bands array<long>")


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of left[i] and right[i]."""
    result = []
    for first, run in slices(left):
        sides = []
        other = pa.chunked_array([right.slice(first, len(run))]).combine_chunks().cast(pa.large_string()).fill_null("")
        for texts in (run, other):
            owner, shingle, times = shingles(texts)
            weight = times * weights[_bucket(shingle)]
            sides.append(((owner.astype(np.uint64) << SHINGLE_BITS) | shingle, weight, np.bincount(owner, weight, len(run))))
        (a, wa, total_a), (b, wb, total_b) = sides
        _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        both = np.bincount((a[at_a] >> SHINGLE_BITS).astype(np.int64), np.minimum(wa[at_a], wb[at_b]), len(run))
        result.append(both / np.maximum(total_a + total_b - both, 1e-9))
    return np.concatenate([np.empty(0), *result])


def _verified(pairs: DataFrame, documents: DataFrame, text: str, shared, similarity: float) -> DataFrame:
    """The (id, other) pairs whose texts are at least that similar, as a table."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = weighted_jaccard(batch.column(2), batch.column(3), shared.value) >= similarity
            yield batch.select(["id", "other"]).filter(pa.array(near))

    joined = pairs.join(documents.withColumnRenamed(text, "left_text"), "id").join(
        documents.select(F.col("id").alias("other"), F.col(text).alias("right_text")), "other"
    )
    id_type = documents.schema["id"].dataType.simpleString()
    links = joined.select("id", "other", "left_text", "right_text").mapInArrow(compare, f"id {id_type}, other {id_type}")
    return write_table(links, new_table_path(documents.sparkSession, "similar_pairs"))


def _with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    return members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def links_across(texts: pa.Array, component: np.ndarray, weights: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar texts in different components: for each text, one per component that it is similar to.

    A list of the texts that hold each shingle gives the overlaps of a text with
    all later ones at once.
    """
    owner, shingle, times = (np.concatenate(x) for x in zip(*((o + first, s, t) for first, run in slices(texts) for o, s, t in [shingles(run)])))
    weight = weights[_bucket(shingle)]
    total = np.bincount(owner, weight * times, len(texts))
    order = np.argsort(shingle, kind="stable")
    ranked = shingle[order]
    begin, end = np.searchsorted(ranked, shingle), np.searchsorted(ranked, shingle, side="right")
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = []
    for k in range(len(texts) - 1):
        own = slice(bounds[k], bounds[k + 1])
        n = end[own] - begin[own]
        if not n.sum():
            continue
        mine = np.repeat(np.arange(own.start, own.stop), n)
        theirs = order[np.repeat(begin[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        both = np.bincount(owner[theirs], np.minimum(times[mine], times[theirs]) * weight[mine], len(texts))
        near = np.flatnonzero((both >= similarity * (total + total[k] - both)) & (component != component[k]))
        near = near[near > k]
        found += [(k, int(near[i])) for i in np.unique(component[near], return_index=True)[1]]
    return found


def _across_groups(grouped: DataFrame, documents: DataFrame, text: str, shared, similarity: float) -> DataFrame:
    """Links (id, other) between members of one band that are still in different components, as a table.

    A band's members are dealt into chunks of about BLOCK, and every two chunks
    meet in a group of their own, so no task holds a whole large band.
    """
    sizes = grouped.groupBy("band").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.ceil(F.count("id") / BLOCK).cast("int").alias("chunks")
    )
    rest = grouped.join(sizes.filter("a != b").select("band", "chunks"), "band")
    rest = rest.withColumn("chunk", F.pmod(F.hash("id"), "chunks")).withColumn("meets", F.explode(F.expr("sequence(0, chunks - 1)")))
    rest = rest.withColumns({"low": F.least("chunk", "meets"), "high": F.greatest("chunk", "meets")})
    id_type = grouped.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        _, component = np.unique(group["component"].to_numpy(), return_inverse=True)
        pairs = links_across(group[text], component, shared.value, similarity) if component.any() else []
        ids = group["id"].combine_chunks()
        left, right = (ids.take(pa.array([p[k] for p in pairs], pa.int64())) for k in (0, 1))
        return pa.table({"id": left, "other": right})

    groups = rest.join(documents.select("id", text), "id").select("band", "low", "high", "id", "component", text)
    links = groups.groupBy("band", "low", "high").applyInArrow(compare, f"id {id_type}, other {id_type}")
    return write_table(links, new_table_path(documents.sparkSession, "similar_pairs"))


def duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the least doc_id among the documents linked to it, for every row with an id.

    Links join texts whose weighted Jaccard similarity is at least `similarity`,
    and exact copies.  NULL texts count as empty; texts without words are linked
    only to exact copies.  Repeated rows get equal results.  Of different texts
    under one id, one stands for the id.
    """
    spark = documents.sparkSession
    ship(spark)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    shared = spark.sparkContext.broadcast(shingle_weights(source, "text"))
    sketches = write_table(_sketches(source, "text", shared), new_table_path(spark, "sketches"))
    copies = sketches.groupBy("digest").agg(F.min("id").alias("first"))
    bands = sketches.join(copies.select(F.col("first").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    buckets = bands.select("id", F.explode("bands").alias("band"))
    pivots = buckets.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low != high")
    members = write_table(buckets.join(pivots, "band"), new_table_path(spark, "shared_bands"))

    texts = source.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = write_table(texts, new_table_path(spark, "candidate_texts"))
    first = members.select("id", F.explode(F.array("low", "high")).alias("other")).filter("id != other")
    first = first.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    links = _verified(first, texts, "text", shared, similarity)

    grouped = write_table(_with_component(members.select("id", "band"), links), new_table_path(spark, "grouped_bands"))
    links = links.unionByName(_across_groups(grouped, texts, "text", shared, similarity))

    classes = _with_component(copies.select(F.col("first").alias("id"), "digest"), links)
    return sketches.join(classes.select("digest", "component"), "digest").select(
        F.col("id").alias(doc_id), F.col("component").alias("class_id")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, class_id and kept of every document; the first document of each class is kept."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_classes(documents).withColumn("kept", F.col("doc_id") == F.col("class_id"))

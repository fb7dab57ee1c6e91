"""Score texts with a causal attention model and with word counts of the whole corpus.

Every text is encoded once, into a stored table of subword ids.  The attention
model reads these ids in overlapping windows and scores each id once.  It is trained where the data lies: every partition runs through its
training texts from the same weights, and the results are averaged.  An eighth of
the texts is learned first, which gives the partitions a common start for the
others.  The model and the word baseline both learn from every training text.
Counts of the most frequent words travel to all tasks; occurrences of the others
are joined with the counts table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import attention
from salestar.llm.embedding_duplicates import k_means
from salestar.llm.package import ship
from salestar.llm.subwords import default_tokenizer, encode_texts
from salestar.llm.words import NOT_SPACE, hash_words, slices
from salestar.plans.storage import new_table_path, write_table

END = 49407
VOCABULARY = 49408
FIRST_PART = 8
SHIPPED_WORDS = 1_000_000
NEIGHBOURS = 32
# Windows take about forty times the bytes of their text, so texts are read in small runs.
RUN_BYTES = 1 << 20
# Small row groups keep few ids in memory while they are written.
ROW_GROUP_BYTES = 1 << 25


def training_part(doc_id):
    """Whether a document may be learned from; the others stay held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2


def word_counts(texts: DataFrame) -> DataFrame:
    """word (its hash) and n over all texts, lower-casing A-Z and splitting at white space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [hash_words(run, NOT_SPACE)[0] for _, run in slices(batch.column(0))]
            words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return write_table(counts, new_table_path(texts.sparkSession, "word_counts"))


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent words, at most SHIPPED_WORDS of them."""
    least, held = 1, 0
    for row in counts.groupBy("n").agg(F.count("word").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += row["words"]
        if held > SHIPPED_WORDS:
            least = row["n"] + 1
            break
    table = counts.filter(F.col("n") >= least).toArrow()
    words, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def _closed(texts: pa.Array, tokenizer: str) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts as binary values: a text's ids and the end id, in two bytes each."""
    for first, ids, ends in encode_texts(texts, tokenizer, RUN_BYTES):
        closed = np.insert(ids.astype("<u2", copy=False), ends[1:], END)
        bounds = 2 * (ends + np.arange(len(ends)))
        yield first, pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(closed)])


def _stored(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, ends) for runs of about RUN_BYTES of text; ends has each text's end within ids, after a leading 0."""
    values, read = batch.column("ids"), np.concatenate([[0], np.cumsum(batch.column("bytes").to_numpy(), dtype=np.int64)])
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1] // 2
    ids = np.frombuffer(values.buffers()[2] or b"", "<u2")
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(read, read[first] + RUN_BYTES, side="right")) - 1)
        yield first, ids[offsets[first] : offsets[last]], (offsets[first : last + 1] - offsets[first]).astype(np.int64)
        first = last


def _summed(frame: DataFrame, function, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over partitions of an array that function makes of a partition's batches, summed on the workers."""

    def whole(batches):
        total = function(batches)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["part"])

    parts = frame.mapInArrow(whole, "part binary").rdd.map(lambda r: np.frombuffer(r["part"], np.float32))
    return parts.treeAggregate(np.zeros(int(np.prod(shape)), np.float64), lambda a, b: a + b, lambda a, b: a + b).reshape(shape)


def fit_model(encoded: DataFrame) -> dict:
    """Classes of ids, shares within their class, and attention weights, learned from all given texts.

    encoded has the texts' ids, their sizes in bytes, and in the column `early` whether a text is among those learned first.
    """

    def neighbours(batches) -> np.ndarray:
        seen = np.zeros(VOCABULARY * (NEIGHBOURS + 1))
        for batch in batches:
            for _, ids, _ in _stored(batch):
                left = ids[:-1].astype(np.int64) * 2654435761 % 4294967296 * NEIGHBOURS >> 32
                seen += np.bincount(ids[1:].astype(np.int64) * (NEIGHBOURS + 1) + left, minlength=len(seen))
                seen += np.bincount(ids.astype(np.int64) * (NEIGHBOURS + 1) + NEIGHBOURS, minlength=len(seen))
        return seen

    seen = _summed(encoded.select("ids", "bytes"), neighbours, (VOCABULARY, NEIGHBOURS + 1))
    count = seen[:, -1] + 0.1
    profile = np.sqrt(seen[:, :-1] / np.maximum(seen[:, :-1].sum(axis=1, keepdims=True), 1))
    common = np.argsort(-count)[:4000]
    centers = k_means(profile[common], attention.CLASSES - 16)
    classes = np.argmax(profile @ centers.T - (centers**2).sum(axis=1) / 2, axis=1)
    classes[common[:16]] = np.arange(attention.CLASSES - 16, attention.CLASSES)
    share = np.log(count / np.bincount(classes, count, attention.CLASSES)[classes])
    weights = attention.new_weights()
    names = list(weights)
    sizes = [weights[n].size for n in names]
    for part in (encoded.filter("early"), encoded.filter("NOT early")):

        def replica(batches, start=weights) -> np.ndarray:
            learner, trained = attention.Learner(start), 0
            for batch in batches:
                for _, ids, ends in _stored(batch):
                    inputs, targets, at = attention.windows(classes[ids], ends)
                    mixed = np.random.default_rng(len(inputs)).permutation(len(inputs))
                    learner.learn(inputs[mixed], targets[mixed], at[mixed] >= 0)
                    trained += len(inputs)
            return np.append(np.concatenate([learner.weights[n].ravel() for n in names]), 1) * trained

        total = _summed(part.select("ids", "bytes"), replica, (sum(sizes) + 1,))
        if total[-1]:
            learned = np.split((total[:-1] / total[-1]).astype(np.float32), np.cumsum(sizes)[:-1])
            weights = {n: p.reshape(weights[n].shape) for n, p in zip(names, learned)}
    return {"classes": classes, "share": share, "weights": weights}


def model_scores(model: dict, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """log10 probability of each text under the attention model."""
    inputs, targets, at = attention.windows(model["classes"][ids], ends)
    scored = at >= 0
    each = model["share"][ids]
    each[at[scored]] += attention.log_probabilities(model["weights"], inputs, targets)[scored]
    return np.add.reduceat(each, ends[:-1]) / np.log(10)


def score_texts(documents: DataFrame, learn_from, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    learn_from is a boolean column of the documents to learn from.  Tokens of the
    counts are words and one end per text; NULL counts as an empty text, which
    has the end alone.  base_score sums log10((c + 1) / (N + V + 1)) over a text's
    tokens, c being a token's count among N training tokens, V of them distinct.
    """
    spark = documents.sparkSession
    ship(spark)
    path = tokenizer or default_tokenizer()
    source = documents.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), learn_from.alias("learn"))
    training = source.filter("learn")
    counts = word_counts(training)
    n_texts = training.count()
    size = counts.agg(F.count("word").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    total, distinct = size["n"] + n_texts, size["v"] + (n_texts > 0)
    frequent = spark.sparkContext.broadcast(frequent_words(counts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = frequent.value
        for batch in batches:
            for first, closed in _closed(batch.column("text"), path):
                run = batch.slice(first, len(closed))
                sums, known, tokens, rare, rare_ends = [], [], [], [], [np.zeros(1, np.int64)]
                for _, small in slices(run.column("text")):
                    hashes, bounds = hash_words(small, NOT_SPACE)
                    order = np.argsort(hashes)
                    at = np.empty(len(hashes), np.int64)
                    at[order] = np.searchsorted(words, hashes[order])
                    found = np.zeros(len(hashes), np.int64)
                    inside = at < len(words)
                    found[inside] = np.where(words[at[inside]] == hashes[inside], n[at[inside]], 0)
                    running = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
                    sums.append(running(np.log10(found + 1.0)))
                    known.append(running(found > 0))
                    tokens.append(np.diff(bounds))
                    rare.append(hashes[found == 0].view(np.int64))
                    rare_ends.append(rare_ends[-1][-1] + np.cumsum(running(found == 0)))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(rare_ends), pa.int32()), pa.array(np.concatenate(rare)))
                numbers = [pa.array(np.concatenate(x)) for x in (tokens, known, sums)]
                columns = [*(run.column(c) for c in ("id", "learn", "early", "bytes")), *numbers, lists, closed]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "learn", "early", "bytes", "words", "known", "logs", "rare", "ids"])

    kind = source.schema["id"].dataType.simpleString()
    early = F.pmod(F.xxhash64("text"), F.lit(FIRST_PART)) == 0
    encoded = source.withColumns({"early": early, "bytes": F.octet_length("text")}).mapInArrow(
        encode, f"id {kind}, learn boolean, early boolean, bytes int, words long, known long, logs double, rare array<long>, ids binary"
    )
    stored = new_table_path(spark, "encoded_texts")
    encoded.withColumn("row", F.monotonically_increasing_id()).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(stored)
    encoded = spark.read.parquet(stored)
    fitted = spark.sparkContext.broadcast(fit_model(encoded.filter("learn")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in _stored(batch):
                run = batch.slice(first, len(ends) - 1).drop_columns(["ids", "bytes"])
                yield run.append_column("score", pa.array(model_scores(fitted.value, ids, ends)))

    scored = encoded.select("id", "words", "known", "logs", "rare", "row", "ids", "bytes").mapInArrow(
        score, f"id {kind}, words long, known long, logs double, rare array<long>, row long, score double"
    )
    scored = write_table(scored, new_table_path(spark, "text_scores"))
    others = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    others = others.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    tokens = F.col("words") + 1
    end_log = float(np.log10(n_texts + 1))
    return scored.join(others, "row", "left").select(
        F.col("id").alias(doc_id),
        tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end_log - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document, with the held-out ones marked."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scores = score_texts(documents, training_part(F.col("doc_id")))
    return scores.withColumn("held_out", ~training_part(F.col("doc_id")))

"""Write token ids as Arrow files of equal-length sequences that readers map into memory.

Documents are encoded, closed with an end id and laid end to end in ascending
id order.  Each task writes one shard: an Arrow IPC file whose batches hold
fixed-size lists of ids and a mask that marks padding, so sequence n of a shard
is an offset into the mapped file and nothing is decoded or copied.  Shards are
written under names of their own per attempt, and only those that a finished
task reports are listed in the index, so a lost executor leaves nothing behind
that a reader would see.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.package import ship
from salestar.llm.subwords import default_tokenizer, encode_texts
from salestar.plans.storage import new_table_path, write_table

SEQUENCE = 2048
BATCH_SEQUENCES = 512
END_ID = 2
INDEX = "shard string, doc_id long, at long, n_tokens long"


def _folder(path: str):
    """The pyarrow file system of a path or URI, and the path on it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class ShardWriter:
    """Packs a stream of ids into sequences and writes them in batches of fixed-size lists."""

    def __init__(self, path: str, sequence: int):
        self.sequence, self.rest, self.written = sequence, [], 0
        self.waiting = 0
        self.schema = pa.schema({"ids": pa.list_(pa.uint16(), sequence), "mask": pa.list_(pa.bool_(), sequence)})
        files, name = _folder(path)
        files.create_dir(name.rpartition("/")[0], recursive=True)
        self.sink = files.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.waiting += len(ids)
        size = self.sequence * BATCH_SEQUENCES
        if self.waiting >= size:
            ids = np.concatenate(self.rest)
            whole = len(ids) // size * size
            for k in range(0, whole, size):
                self._write(ids[k : k + size], size)
            self.rest, self.waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, valid: int) -> None:
        flat, mask = pa.array(ids), pa.array(np.arange(len(ids)) < valid)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.sequence) for x in (flat, mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        ids = np.concatenate([np.empty(0, np.uint16), *self.rest])
        if len(ids):
            self._write(np.pad(ids, (0, -len(ids) % self.sequence)), len(ids))
        self.file.close()
        self.sink.close()


class ShardReader:
    """Random access to a shard: `sequence(n)` and `ids(start, end)` are views of the mapped file."""

    def __init__(self, path: str):
        files, name = _folder(path)
        self.source = pa.memory_map(name) if files.type_name == "local" else files.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size
        self.batches: dict[int, np.ndarray] = {}

    def _batch(self, k: int, column: str = "ids") -> np.ndarray:
        values = self.file.get_batch(k).column(column).flatten()
        return values.to_numpy(zero_copy_only=column == "ids")

    def sequence(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the shard's n-th sequence."""
        k, row = divmod(n, BATCH_SEQUENCES)
        part = slice(row * self.length, (row + 1) * self.length)
        return self._batch(k)[part], self._batch(k, "mask")[part]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from start to end of the shard's stream, across sequences and batches."""
        size = self.length * BATCH_SEQUENCES
        parts = [
            self._batch(k)[max(0, start - k * size) : end - k * size] for k in range(start // size, -(-end // size))
        ]
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint16), *parts])


def write_tokens(
    documents: DataFrame,
    folder: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    sequence: int = SEQUENCE,
) -> DataFrame:
    """Encode all texts into shards under folder and return the stored index of documents.

    The index has shard (the file), doc_id, at (the document's first id within
    the shard), n_tokens with the end id, and start, the number of ids before it
    in the whole corpus.  NULL texts count as empty and hold the end id alone;
    repeated ids stay next to each other, NULL ids come first.
    """
    path = tokenizer or default_tokenizer()
    folder = folder.rstrip("/")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name, at = None, f"{folder}/{uuid.uuid4().hex}.arrow", 0
        for batch in batches:
            writer = writer or ShardWriter(name, sequence)
            for first, ids, ends in encode_texts(batch.column(1), path):
                closed = np.insert(ids, ends[1:], END_ID)
                writer.add(closed)
                lengths = np.diff(ends) + 1
                starts = at + np.cumsum(lengths) - lengths
                at += len(closed)
                names = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(lengths), np.int8)), pa.array([name]))
                columns = [names.cast(pa.string()), batch.column(0).slice(first, len(lengths)), pa.array(starts), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "at", "n_tokens"])
        if writer:
            writer.close()

    spark = documents.sparkSession
    ship(spark)
    ordered = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = write_table(ordered.mapInArrow(shards, INDEX), new_table_path(spark, "token_index"))
    sizes = index.groupBy("shard").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.sum("n_tokens").alias("n"))
    before, offsets = 0, []
    for row in sizes.orderBy(F.col("least").asc_nulls_first(), F.col("most").asc_nulls_first()).toLocalIterator():
        offsets.append((row["shard"], before))
        before += row["n"]
    starts = spark.createDataFrame(offsets, "shard string, before long")
    return index.join(starts, "shard").withColumn("start", F.col("before") + F.col("at")).drop("before")


def read_documents(index: DataFrame) -> DataFrame:
    """index with ids_crc32, the checksum of each document's ids as stored in the shards.

    Ids count as little-endian unsigned 32-bit integers.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, reader = None, None
        for batch in batches:
            sums = []
            for name, at, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "at", "n_tokens"))):
                if name != shard:
                    shard, reader = name, ShardReader(name)
                sums.append(zlib.crc32(reader.ids(at, at + n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], names=[*batch.schema.names, "ids_crc32"])

    fields = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(checksums, f"{fields}, ids_crc32 long")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from its token files."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    index = write_tokens(documents, new_table_path(spark, "token_shards"))
    return read_documents(index).select("doc_id", "start", "n_tokens", "ids_crc32")

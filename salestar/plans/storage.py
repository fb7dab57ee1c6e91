"""Where jobs write their tables, and small file-system steps for publishing them.

Tables go under the shared folder the cluster names in `spark.checkpoint.dir`
(sub-folder `salestar`).  A local session without that setting gets a fresh
temporary folder; a cluster session without it is refused, since executors
could not share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="salestar-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/salestar"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written relation, unique to this call."""
    return f"{work_root(spark)}/tables/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet at a new path and return the table read back from there.

    Reading back cuts the lineage: later steps start from the stored rows.  An
    existing path is never replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _write_file(spark: SparkSession, path: str, content: str) -> None:
    """Create a new small file at path; it appears whole, by rename from a hidden temporary."""
    fs, p, jvm = _jvm_fs(spark, path)
    parent = p.getParent()
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def _read_file(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Publish a new value of the small text record at path.

    Every value is a new file in the folder `path`, named so that names sort
    by publication time; nothing earlier is rewritten or removed, and readers
    see the newest complete value.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fs, p, _ = _jvm_fs(spark, path)
    fs.mkdirs(p)
    _write_file(spark, f"{path}/{name}", content)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The newest value published at path with write_text, or None."""
    values = [n for n in list_children(spark, path) if not n.startswith("_")]
    if not values:
        return None
    return _read_file(spark, f"{path}/{values[-1]}")


def committed(spark: SparkSession, folder: str) -> str | None:
    """The first attempt folder under folder that Spark committed (has _SUCCESS), if any."""
    for attempt in list_children(spark, folder):
        path = f"{folder}/{attempt}"
        if not attempt.startswith("_") and exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def new_attempt(folder: str) -> str:
    return f"{folder}/attempt-{uuid.uuid4().hex[:12]}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote in the same run (partial outputs only)."""
    fs, p, _ = _jvm_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)

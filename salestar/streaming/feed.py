"""Structured Streaming jobs over the line change feed.

The feed is a folder of Parquet files read with the file stream source, so a
restarted query resumes from its checkpoint.  Sinks are idempotent per
micro-batch: a `foreachBatch` writer writes its batch into an attempt folder
under the batch id and skips a batch that already has a committed attempt, and
readers take one committed attempt per batch, so a batch replayed after a
failure is counted once.  File sinks keep Spark's exactly-once commit log.

Upserts and deletes per line are kept merge-on-read: every batch appends its
newest change per line to a changelog; the current table is the latest change
per line over the changelog, computed with a map-side-combined `max_by`.
`compact` folds the committed batches into a snapshot of the latest change per
key, so readers scan one snapshot plus the batches after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestar.config import SALE
from salestar.operators import fact
from salestar.plans import storage
from salestar.schema import FEED_SCHEMA, STAGING_COLUMNS


def feed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed under folder as a streaming DataFrame.

    What matches pattern may be single files, tables stored as a folder of part
    files, or both.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces a plain name is a pattern too, which a stream accepts for files and folders alike.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def _run(query_writer, checkpoint: str, trigger: dict | None = None):
    """Start the query with its checkpoint.

    By default it consumes what is available now and stops; pass for example
    trigger={"processingTime": "1 minute"} to keep it running, in which case
    the started query is returned without waiting.
    """
    query = query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return query


def _latest(df: DataFrame, key: str, order: Column) -> DataFrame:
    payload = F.struct(*[c for c in df.columns if c != key])
    return df.groupBy(key).agg(F.max_by(payload, order).alias("c")).select(key, "c.*")


def _batch_writer(path: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        if storage.committed(batch.sparkSession, folder) is None:
            transform(batch).write.mode("errorifexists").parquet(storage.new_attempt(folder))

    return write


def _committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    out = {}
    for name in storage.list_children(spark, path):
        if name.startswith("batch_id="):
            done = storage.committed(spark, f"{path}/{name}")
            if done:
                out[int(name.split("=", 1)[1])] = done
    return out


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    record = storage.read_text(spark, f"{path}/_SNAPSHOT")
    if not record:
        return None
    upto, folder = record.split("\t", 1)
    return int(upto), folder


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Change rows with their batch_id: the latest compacted snapshot plus later committed batches.

    Each batch contributes one committed attempt, so a replayed batch counts once.
    """
    snapshot = _snapshot(spark, path)
    upto = snapshot[0] if snapshot else -1
    attempts = [p for b, p in sorted(_committed_batches(spark, path).items()) if b > upto]
    parts = []
    if attempts:
        df = spark.read.parquet(*attempts)
        batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("long")
        parts.append(df.withColumn("batch_id", batch_id))
    if snapshot:
        parts.append(spark.read.parquet(snapshot[1]))
    if not parts:
        raise FileNotFoundError(f"no committed batches under {path}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact(spark: SparkSession, path: str, key: str, order: Column) -> int:
    """Fold all committed batches into one snapshot holding the latest row per key.

    Delete changes stay in the snapshot as rows, so a late change that is older
    than a delete still loses to it.  Readers switch to the snapshot when its
    record is published; batches are never removed.  Returns the last batch
    folded in (-1 when there is none).
    """
    batches = _committed_batches(spark, path)
    if not batches:
        return -1
    upto = max(batches)
    snapshot = _snapshot(spark, path)
    if snapshot and snapshot[0] >= upto:
        return snapshot[0]
    changes = read_batches(spark, path).filter(F.col("batch_id") <= upto)
    latest = _latest(changes, key, order)
    folder = storage.new_attempt(f"{path}/_snapshots/upto={upto}")
    latest.write.mode("errorifexists").parquet(folder)
    storage.write_text(spark, f"{path}/_SNAPSHOT", f"{upto}\t{folder}")
    return upto


def compact_sales_fact(spark: SparkSession, table: str) -> int:
    return compact(spark, f"{table}/changelog", "line_id", F.struct("arrived_at", "feed_id"))


def compact_daily_store_revenue(spark: SparkSession, table: str) -> int:
    return compact(spark, f"{table}/changelog", "line_id", F.struct("arrived_at", "feed_id"))


def compact_first_purchase(spark: SparkSession, table: str) -> int:
    return compact(spark, f"{table}/updates", "customer_id", F.col("batch_id"))


# Sales fact maintained from the feed.

def _fact_changes(batch: DataFrame) -> DataFrame:
    latest = _latest(batch, "line_id", F.struct("arrived_at", "feed_id"))
    facts = fact.sales_fact(latest)
    return facts.join(latest.select("line_id", "feed_id", "arrived_at", "op"), "line_id")


def run_sales_fact_stream(
    spark: SparkSession, feed_folder: str, table: str, pattern: str = "*.parquet", trigger: dict | None = None
):
    """Append each batch's newest change per line, as fact rows, to table/changelog."""
    stream = feed_stream(spark, feed_folder, pattern)
    writer = stream.writeStream.foreachBatch(_batch_writer(f"{table}/changelog", _fact_changes))
    return _run(writer, f"{table}/_checkpoint", trigger)


def current_sales_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact as of the last committed batch: latest change per line, deletes removed."""
    log = read_batches(spark, f"{table}/changelog").drop("batch_id")
    latest = _latest(log, "line_id", F.struct("arrived_at", "feed_id"))
    return latest.filter(F.col("op") == F.lit("upsert")).select(*fact.FACT_COLUMNS, "feed_id")


# Daily revenue per store from on-time changes.

def on_time(order_date: Column, arrived_at: Column, allowed_days: int = 3) -> Column:
    """arrived_at before 00:00 of the day `allowed_days` after order_date."""
    deadline = F.date_add(order_date, allowed_days).cast("timestamp_ntz")
    return order_date.isNotNull() & (arrived_at < deadline)


def _on_time_changes(batch: DataFrame) -> DataFrame:
    dated = fact.add_order_dates(batch).filter(on_time(F.col("order_date"), F.col("arrived_at")))
    latest = _latest(dated.drop("order_date", "order_ts"), "line_id", F.struct("arrived_at", "feed_id"))
    measures = fact.sales_fact(latest).select("line_id", "order_date", "store_label", "net_revenue", "return_value")
    return measures.join(latest.select("line_id", "feed_id", "arrived_at", "op"), "line_id")


def run_daily_store_revenue_stream(
    spark: SparkSession, feed_folder: str, table: str, pattern: str = "*.parquet", trigger: dict | None = None
) -> None:
    stream = feed_stream(spark, feed_folder, pattern)
    writer = stream.writeStream.foreachBatch(_batch_writer(f"{table}/changelog", _on_time_changes))
    return _run(writer, f"{table}/_checkpoint", trigger)


def daily_store_revenue(spark: SparkSession, table: str) -> DataFrame:
    log = read_batches(spark, f"{table}/changelog").drop("batch_id")
    latest = _latest(log, "line_id", F.struct("arrived_at", "feed_id"))
    return (
        latest.filter(F.col("op") == F.lit("upsert"))
        .groupBy("order_date", "store_label")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
            F.sum("return_value").cast("decimal(38,4)").alias("return_value"),
        )
    )


# Repeated deliveries dropped while streaming.

KEPT_COLUMNS = ("feed_id", "line_id", "arrived_at", "op")


def change_signature() -> Column:
    """Digest of a change's op and all 12 values (NULL fields omitted, so NULL equals NULL)."""
    return F.sha2(F.to_json(F.struct("op", *STAGING_COLUMNS)), 256)


def drop_repeats(changes: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """The changes that differ in op or values from the one before them for the same line.

    kept holds changes kept earlier.  A repeat equals the change kept last before
    it, so those are all that is needed of the past.
    """
    signed = changes.select(*KEPT_COLUMNS, change_signature().alias("signature"), F.lit(True).alias("_new"))
    if kept is not None:
        known = kept.select(*KEPT_COLUMNS, "signature", F.lit(False).alias("_new"))
        signed = signed.unionByName(known.join(changes.select("line_id"), "line_id", "left_semi"))
    before = F.lag("signature").over(Window.partitionBy("line_id").orderBy("arrived_at", "feed_id"))
    compared = signed.withColumn("_repeat", F.col("signature").eqNullSafe(before))
    return compared.filter(F.col("_new") & ~F.col("_repeat")).drop("_new", "_repeat")


def run_dedup_stream(
    spark: SparkSession, feed_folder: str, table: str, pattern: str = "*.parquet", trigger: dict | None = None
):
    """Append each batch's changes that are no repeats to the table at table/kept.

    Batches arrive in the order of their changes.  Each is compared with what
    earlier ones kept: the newest kept change per line in the compacted
    snapshot, and all kept since.
    """
    path = f"{table}/kept"

    def fresh(batch: DataFrame) -> DataFrame:
        started = _committed_batches(batch.sparkSession, path)
        return drop_repeats(batch, read_batches(batch.sparkSession, path) if started else None)

    writer = feed_stream(spark, feed_folder, pattern).writeStream.foreachBatch(_batch_writer(path, fresh))
    return _run(writer, f"{table}/_checkpoint", trigger)


def compact_dedup(spark: SparkSession, table: str) -> int:
    """Store the newest kept change per line, which is all that later batches need; kept changes stay."""
    return compact(spark, f"{table}/kept", "line_id", F.struct("arrived_at", "feed_id"))


def kept_changes(spark: SparkSession, table: str) -> DataFrame:
    """All changes kept so far, from every committed batch."""
    batches = _committed_batches(spark, f"{table}/kept")
    if not batches:
        return spark.createDataFrame([], FEED_SCHEMA).select(*KEPT_COLUMNS)
    return spark.read.parquet(*batches.values()).select(*KEPT_COLUMNS)


# Earliest sale per customer, tracked with streaming state.

def run_first_purchase_stream(
    spark: SparkSession, feed_folder: str, table: str, pattern: str = "*.parquet", trigger: dict | None = None
):
    """Stateful aggregation per customer; each batch appends the customers it updated."""
    stream = feed_stream(spark, feed_folder, pattern)
    images = fact.add_customer(fact.add_order_dates(fact.add_movement(stream)))
    sales = images.filter(
        (F.col("op") == F.lit("upsert"))
        & (F.col("movement") == F.lit(SALE))
        & F.col("has_customer")
        & F.col("order_date").isNotNull()
    )
    firsts = sales.groupBy("customer_id").agg(
        F.min("order_date").alias("first_sale_date"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("changes"),
    )
    writer = firsts.writeStream.outputMode("update").foreachBatch(
        _batch_writer(f"{table}/updates", lambda b: b)
    )
    return _run(writer, f"{table}/_checkpoint", trigger)


def customer_first_purchase(spark: SparkSession, table: str) -> DataFrame:
    """Each customer's row from the last batch that updated it."""
    updates = read_batches(spark, f"{table}/updates")
    return _latest(updates, "customer_id", F.col("batch_id")).select(
        "customer_id", "first_sale_date", "first_arrived_at", "changes"
    )

"""Jobs that keep staging lines right: their history, missing return lines and missing values.

What a job stores goes under the warehouse folder of its input tables and is
found again by later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.operators import history, repair, slips
from salestar.plans import storage
from salestar.plans.loading import warehouse
from salestar.schema import STAGING_COLUMNS
from salestar.sources.tables import read_feed, read_return_slips, read_staging, staging_columns


def line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every line, stored; the first run starts from staging, later ones extend the stored history."""
    return extend_stored_history(spark, read_staging(spark, folder), read_feed(spark, folder), f"{warehouse(spark, folder)}/line_history")


def extend_stored_history(spark: SparkSession, staging: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Apply the feed to the history stored under target, or to staging before the first run, and publish the result."""
    current = storage.read_text(spark, f"{target}/_CURRENT")
    versions = spark.read.parquet(current) if current else history.first_versions(staging)
    path = storage.new_attempt(target)
    extended = storage.write_table(history.extend_history(versions, feed), path)
    storage.write_text(spark, f"{target}/_CURRENT", path)
    return extended


def month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each sales month's net revenue was restated, month by month."""
    return history.month_restatements(line_history(spark, folder))


def repair_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with gaps filled, written as a new table; the unrepaired lines stay."""
    return storage.write_table(repair.repair_staging(read_staging(spark, folder)), storage.new_table_path(spark, "repaired_staging"))


def book_missing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The return lines booked for slips that had none: slip_id and a staging line each."""
    return book_returns(spark, read_return_slips(spark, folder), read_staging(spark, folder), f"{warehouse(spark, folder)}/missing_returns")


def booked_lines(spark: SparkSession, target: str) -> DataFrame | None:
    """All return lines booked under target so far, each with its slip_id."""
    folder = f"{target}/lines"
    done = [f"{folder}/{b}" for b in storage.list_children(spark, folder) if storage.exists(spark, f"{folder}/{b}/_SUCCESS")]
    return spark.read.parquet(*done) if done else None


def with_booked_lines(staging: DataFrame, booked: DataFrame | None) -> DataFrame:
    return staging.unionByName(staging_columns(booked)) if booked else staging


def book_returns(spark: SparkSession, return_slips: DataFrame, staging: DataFrame, target: str) -> DataFrame:
    """Book what slips returned without a return line, append it to the lines kept under target and return them all.

    The lines name their slips, which count as booked from then on, so a further
    run books nothing twice.  Slips that take no units are set aside with the
    reason under target/set_aside.
    """
    booked = booked_lines(spark, target)
    if booked:
        known = booked.select("slip_id", F.col("line_id").alias("_booked"))
        return_slips = return_slips.join(known, "slip_id", "left").withColumn("return_line_id", F.coalesce("_booked", "return_line_id")).drop("_booked")
    lines = with_booked_lines(staging, booked)
    unbooked = storage.write_table(slips.unbooked_slips(return_slips, lines), storage.new_table_path(spark, "unbooked_slips"))
    set_aside = unbooked.filter(F.col("reason").isNotNull()).select("slip_id", "reason")
    set_aside.write.parquet(storage.new_attempt(f"{target}/set_aside"))
    last = lines.agg(F.coalesce(F.max("line_id"), F.lit(0))).first()[0]
    slips.missing_return_lines(unbooked, last).write.parquet(storage.new_attempt(f"{target}/lines"))
    return booked_lines(spark, target).select("slip_id", "line_id", *STAGING_COLUMNS)

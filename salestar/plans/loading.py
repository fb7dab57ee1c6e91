"""Loading jobs: workbook rows to staging, incremental appends, the change feed and JDBC export.

Each job takes the session and the folder holding the input tables.  Jobs that
store results write them under `<spark.checkpoint.dir>/salestar/warehouse/<key>`,
where key is derived from the input folder, so reruns on the same input
replace their own earlier results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.plans import storage
from salestar.sources import cells, feed, jdbc, load
from salestar.sources.line_ids import assign_line_ids as number_rows
from salestar.sources.tables import read_feed, read_sheet_files, read_sheet_rows, read_staging

DEFAULT_SINCE = "2024-07-01 00:00:00"


def warehouse(spark: SparkSession, folder: str) -> str:
    key = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{storage.work_root(spark)}/warehouse/{key}"


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cells.normalize_missing(read_sheet_rows(spark, folder))


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return cells.coerce_timestamp(read_sheet_rows(spark, folder))


def conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    return cells.conform_staging(read_sheet_rows(spark, folder))


def assign_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    rows = cells.data_rows(read_sheet_rows(spark, folder)).select("file_name", "row_index")
    return number_rows(rows).select("file_name", "row_index", "line_id")


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows with their reason, written to the quarantine folder."""
    rejected = cells.validate_workbooks(read_sheet_rows(spark, folder))
    return storage.write_table(rejected, storage.new_table_path(spark, "quarantine"))


def load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of staging from all workbook rows; returns the published staging."""
    result = load.load_workbooks(spark, read_sheet_rows(spark, folder), f"{warehouse(spark, folder)}/staging")
    return result.staging


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and files read, loaded and rejected by a full load of the workbook rows."""
    return load.load_report(load.validated_rows(read_sheet_rows(spark, folder)))


def load_workbooks_incremental(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Rows appended to staging from workbooks modified after `since`."""
    return load.load_workbooks_incremental(
        spark,
        read_sheet_files(spark, folder),
        read_sheet_rows(spark, folder),
        read_staging(spark, folder),
        f"{warehouse(spark, folder)}/incremental",
        since,
    )


def merge_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with the change feed applied, written as a new table version."""
    merged = feed.merge_line_feed(read_staging(spark, folder), read_feed(spark, folder))
    return storage.write_table(merged, storage.new_table_path(spark, "merged_staging"))


def database(folder: str, url: str | None) -> tuple[str, dict[str, str]]:
    """url and connection properties; without a url, an in-memory Derby database of the Spark JVM, which only this process sees."""
    target = url or f"jdbc:derby:memory:salestar_{hashlib.sha1(folder.encode()).hexdigest()[:8]};create=true"
    return target, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if target.startswith("jdbc:derby") else {}


def export_staging_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy staging into a database table STAGING, replacing its contents in one transaction."""
    target, props = database(folder, url)
    out = jdbc.export_jdbc(read_staging(spark, folder), target, "STAGING", props, key="line_id")
    return out.select([F.col(c).alias(c.lower()) for c in out.columns])

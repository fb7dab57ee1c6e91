"""Reading the stored tables: staging lines, change feed and workbook listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestar.schema import FEED_SCHEMA, STAGING_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table named `name` inside `folder` (file `name.parquet`)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staging_columns(lines: DataFrame) -> DataFrame:
    """The staging columns of lines, in order and with their types."""
    return lines.select(*[lines[f.name].cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def staging_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/order_lines.parquet"


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table, one row per order line, with the staging column types."""
    return staging_columns(spark.read.parquet(staging_path(folder)))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed in its stored column types."""
    df = read_table(spark, folder, "line_feed")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def read_return_slips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "return_slips")


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_files")

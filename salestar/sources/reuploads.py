"""Workbooks uploaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reuploaded_workbooks(sheet_rows: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Each workbook whose data rows repeat those of an earlier upload, with that original.

    A workbook is known by its number of rows and two independent 64-bit sums
    over its rows' hashes, so rows are combined before the shuffle and their
    order does not matter.  Cells are marked before hashing to keep NULL apart
    from empty text.  Workbooks that the listing lacks count as the latest.
    """
    marked = F.transform("cells", lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("")))
    print_of = lambda seed: F.sum(F.xxhash64(F.lit(seed), "row_index", F.size("cells"), marked).cast("decimal(20,0)"))
    books = sheet_rows.filter("row_index > 0").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"), print_of(1).alias("print_a"), print_of(2).alias("print_b")
    )
    listed = sheet_files.groupBy("file_name").agg(F.min("modified_at").alias("modified_at"))
    same = Window.partitionBy("data_rows", "print_a", "print_b").orderBy(F.col("modified_at").asc_nulls_last(), "file_name")
    dated = books.join(listed, "file_name", "left").withColumn("original_file_name", F.first("file_name").over(same))
    return dated.filter("file_name != original_file_name").select("file_name", "original_file_name", "data_rows")

"""Report jobs: each takes the session and the tables folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestar.config import DEFAULT_ANCHOR_YEAR, ProfileSettings
from salestar.operators import baskets, breakdowns, customers, dimensions, fact, orders, reports, slips
from salestar.plans import star
from salestar.plans.storage import new_table_path, write_table
from salestar.schema import STAGING_COLUMNS
from salestar.sources import feed, reuploads
from salestar.sources.tables import read_feed, read_return_slips, read_sheet_files, read_sheet_rows, read_staging


def segment_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, active customers and net revenue per lifecycle segment.

    Only the summary part of the profile is needed: the segment, activity and
    revenue columns are the profile's own, without its gap, retention and
    discount joins.
    """
    return reports.segment_counts(star.profile_parts(spark, folder).segments())


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    settings = ProfileSettings()
    parts = star.profile_parts(spark, folder, settings)
    return reports.retention_cohorts(parts.retention_by_first_date(), settings.horizons)


def store_month_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    settings = ProfileSettings()
    parts = star.profile_parts(spark, folder, settings)
    return reports.store_cohort_retention(parts.retention_by_first_date(), settings.horizons)


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    return slips.match_returns(read_return_slips(spark, folder), star.sales_fact(spark, folder))


def return_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    sales = fact.sales_fact(staging)
    matched = slips.match_returns(read_return_slips(spark, folder), sales)
    return slips.return_delay_curve(matched, sales, dimensions.dim_product(staging))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_affinity(star.sales_fact(spark, folder))


def reuploaded_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return reuploads.reuploaded_workbooks(read_sheet_rows(spark, folder), read_sheet_files(spark, folder))


def customer_profile_history(spark: SparkSession, folder: str, anchor_years: tuple[int, ...] = (2022, 2023, 2024)) -> DataFrame:
    """Profiles of several anchor years in one table partitioned by year."""
    days = write_table(star.order_days(spark, folder), new_table_path(spark, "order_days"))
    history = customers.profile_history(days, anchor_years)
    path = new_table_path(spark, "customer_profile_history")
    history.write.partitionBy("anchor_year").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def profile_changes_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose profile the change feed alters."""
    staging, changes = read_staging(spark, folder), read_feed(spark, folder)
    states = (staging, feed.merge_line_feed(staging, changes))
    old, new = (write_table(orders.order_days(fact.sales_fact(lines)), new_table_path(spark, "order_days")) for lines in states)
    replaced = staging.join(changes.select("line_id").distinct(), "line_id", "left_semi")
    changed = replaced.select("order_id", "customer_code").unionByName(changes.select("order_id", "customer_code"))
    changed = fact.add_customer(changed).select("order_id", "customer_id").distinct()
    return customers.profile_changes_between(old, new, write_table(changed, new_table_path(spark, "changed_orders")))


def store_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_year_sales(star.sales_fact(spark, folder))


def category_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return reports.category_year_sales(fact.sales_fact(staging), dimensions.dim_product(staging))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(star.sales_fact(spark, folder))


def return_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.return_rate(star.sales_fact(spark, folder), "store_label")


def return_rate_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return reports.return_rate(star.sales_fact(spark, folder), "sku")


def discount_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_by_store(star.sales_fact(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return reports.one_row(
        reports.data_quality_counts(fact.sales_fact(staging)),
        reports.repeated_line_count(staging, STAGING_COLUMNS),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_line_groups(read_staging(spark, folder), STAGING_COLUMNS)


def quarantine_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines needing review, written to their own table."""
    staging = read_staging(spark, folder)
    staged = fact.add_order_dates(fact.add_movement(staging))
    return write_table(
        reports.quarantine_review_lines(staged), new_table_path(spark, "quarantined_lines")
    )


def shared_orders(spark: SparkSession, folder: str) -> DataFrame:
    parts = star.profile_parts(spark, folder)
    return reports.shared_orders(star.sales_fact(spark, folder), parts.order_status)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_revenue(star.profile_parts(spark, folder).segments())


def top_skus_by_margin_per_category(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return reports.top_skus_by_margin_per_category(
        fact.sales_fact(staging), dimensions.dim_product(staging)
    )


def repeat_purchase_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_purchase_by_year(star.profile_parts(spark, folder).events)


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gap_histogram(star.profile_parts(spark, folder).gaps)


def cohort_revenue_matrix(spark: SparkSession, folder: str) -> DataFrame:
    parts = star.profile_parts(spark, folder)
    return reports.cohort_revenue_matrix(star.sales_fact(spark, folder), parts.first_last)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(star.sales_fact(spark, folder))


def segment_by_anchor_year(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segments_by_anchor_year(star.order_days(spark, folder), (2022, 2023, 2024))


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_transitions(star.order_days(spark, folder), 2023, 2024)


def segment_by_first_store(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and net revenue per store of first purchase and lifecycle segment."""
    parts = star.profile_parts(spark, folder)
    first = parts.first_last.select("customer_id", "first_date", "first_store_label")
    return reports.segment_by_first_store(parts.segments().join(first, "customer_id", "inner"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year, province, category and customer segment with all subtotals, written as a table."""
    staging = read_staging(spark, folder)
    segments = star.profile_parts(spark, folder).segments()
    details = breakdowns.sales_details(fact.with_measures(staging), dimensions.dim_product(staging), segments)
    details = write_table(details, new_table_path(spark, "sales_details"))
    return write_table(breakdowns.sales_cube(details), new_table_path(spark, "sales_cube"))


def revenue_bridge(spark: SparkSession, folder: str, year: int = DEFAULT_ANCHOR_YEAR) -> DataFrame:
    """What moved each category's net revenue from the year before to `year`."""
    staging = read_staging(spark, folder)
    return breakdowns.revenue_bridge(fact.sales_fact(staging), dimensions.dim_product(staging), year)

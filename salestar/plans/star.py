"""Jobs over the staging table: the sales fact, its parts, the dimensions and the profile.

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame.  Jobs whose output is a stored relation write it under the shared
work folder and return the table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.config import ProfileSettings
from salestar.operators import customers, dimensions, fact, orders
from salestar.plans import increments, publish
from salestar.plans.loading import DEFAULT_SINCE, database, warehouse
from salestar.plans.storage import new_table_path, write_table
from salestar.sources import jdbc
from salestar.sources.tables import read_sheet_files, read_sheet_rows, read_staging, staging_path


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_staging(spark, folder)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact.sales_fact(read_staging(spark, folder))


def _line_columns(spark, folder, step, *names) -> DataFrame:
    return step(read_staging(spark, folder)).select("line_id", *names)


# Line-level parts of the fact, each keyed by line_id.

def classify_movement(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_movement, "movement")


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_order_dates, "order_date", "order_ts")


def normalize_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_customer, "customer_id", "has_customer")


def label_store(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_store_label, "store_label")


def flag_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(
        spark, folder, fact.add_completeness,
        "has_customer", "has_store", "has_sku", "has_list_price", "has_cost",
    )


def impute_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_prices, "list_price", "unit_price", "unit_cost")


def line_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_quantity, "quantity", "line_value")


def signed_units(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_signed_units, "net_units")


def signed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_signed_revenue, "net_revenue", "gross_revenue")


def return_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_return_measures, "return_units", "return_value")


def line_discount(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_discount, "discount")


def line_surcharge(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_surcharge, "surcharge")


def line_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_cogs, "cogs")


def split_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(
        spark, folder, fact.add_discount_split,
        "has_discount", "discounted_revenue", "undiscounted_revenue",
    )


def gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    return _line_columns(spark, folder, fact.add_margin, "gross_profit", "gross_margin_pct")


# Stored relations of the star schema.

def build_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the sales fact from staging and write it as a table."""
    return write_table(sales_fact(spark, folder), new_table_path(spark, "sales_fact"))


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    dim = dimensions.dim_store(read_staging(spark, folder))
    return write_table(dim, new_table_path(spark, "dim_store"))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    dim = dimensions.dim_product(read_staging(spark, folder))
    return write_table(dim, new_table_path(spark, "dim_product"))


def order_days(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_days(sales_fact(spark, folder))


def profile_parts(
    spark: SparkSession, folder: str, settings: ProfileSettings = ProfileSettings(), materialize: bool = False
) -> customers.ProfileParts:
    return customers.ProfileParts(order_days(spark, folder), settings, materialize)


def customer_profile(
    spark: SparkSession, folder: str, settings: ProfileSettings = ProfileSettings()
) -> DataFrame:
    """The full profile; the order-day rows are checkpointed once and shared by all its parts."""
    return profile_parts(spark, folder, settings, materialize=True).profile()


def build_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every customer with the default settings and write it as a table."""
    return write_table(customer_profile(spark, folder), new_table_path(spark, "customer_profile"))


def build_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence each known customer's purchase events, with gaps, written as a table."""
    gaps = profile_parts(spark, folder).gaps
    return write_table(gaps, new_table_path(spark, "order_gaps"))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers with the segment of their profile row, written as a table.

    Segment and customer_count come from the profile's summary part, which
    gives the same values as the full profile without its other joins.
    """
    parts = profile_parts(spark, folder)
    dim = customers.dim_customer(parts.days, parts.segments())
    return write_table(dim, new_table_path(spark, "dim_customer"))


# Customer-level parts of the profile.

def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_totals(profile_parts(spark, folder).summary)


def yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.yearly_revenue(profile_parts(spark, folder).summary)


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_activity(profile_parts(spark, folder).summary)


def lifecycle_flags(spark: SparkSession, folder: str) -> DataFrame:
    return customers.lifecycle_flags(profile_parts(spark, folder).summary)


def lifecycle_segment(spark: SparkSession, folder: str) -> DataFrame:
    return customers.lifecycle_segment(profile_parts(spark, folder).summary)


def average_purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    return customers.average_purchase_gap(profile_parts(spark, folder).gaps)


def first_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return profile_parts(spark, folder).first_last


def retention_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profile_parts(spark, folder).retention


def order_discount_status(spark: SparkSession, folder: str) -> DataFrame:
    return profile_parts(spark, folder).order_status


def discount_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile_parts(spark, folder).discount_counts


def discount_affinity(spark: SparkSession, folder: str) -> DataFrame:
    parts = profile_parts(spark, folder)
    return customers.discount_affinity(
        parts.summary, parts.discount_counts, parts.settings.threshold
    )


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    return profile_parts(spark, folder).events


def purchase_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return profile_parts(spark, folder).sequence.select(
        "customer_id", "order_id", "order_date", "order_seq"
    )


def multi_date_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.multi_date_orders(profile_parts(spark, folder).events)


def dim_store_folded(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_store_folded(read_staging(spark, folder))


def store_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.store_name_variants(read_staging(spark, folder))


def sku_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.sku_category_conflicts(read_staging(spark, folder))


# Publication of the star schema.

def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store the six relations over the current staging, register them as views and return their row counts."""
    root = f"{warehouse(spark, folder)}/views"
    publish.refresh_from_lines(spark, [staging_path(folder)], root)
    return publish.register_views(spark, root)


def publish_star_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy the six relations over the current staging to database tables, replaced together.

    Returns table_name, row_count and net_revenue as the database reports them.
    """
    root = f"{warehouse(spark, folder)}/database"
    publish.refresh_from_lines(spark, [staging_path(folder)], root)
    tables = {name: df for name, df in publish.published_tables(spark, root).items() if name != "staging"}
    target, props = database(folder, url)
    jdbc.replace_tables(tables, target, props)
    totals = (
        jdbc.table_total(spark, target, name, publish.REVENUE_COLUMNS.get(name), props).select(F.lit(name).alias("table_name"), "*") for name in tables
    )
    return reduce(DataFrame.unionByName, totals)


def star_root(spark: SparkSession, folder: str) -> str:
    return f"{warehouse(spark, folder)}/star"


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh from the workbook rows; returns the row count of each published relation."""
    return publish.refresh_star_schema(spark, read_sheet_rows(spark, folder), star_root(spark, folder))


def append_and_refresh(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Append workbooks modified after `since` to the staging table and bring all relations up to date."""
    return increments.append_and_refresh(
        spark,
        read_sheet_files(spark, folder),
        read_sheet_rows(spark, folder),
        staging_path(folder),
        f"{warehouse(spark, folder)}/appended_star",
        since,
    )


def partitioned_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by order year and month; return line count and revenue per partition."""
    return publish.partitioned_fact_export(sales_fact(spark, folder), new_table_path(spark, "fact_by_month"))

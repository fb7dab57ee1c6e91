"""Physical plans: where the work runs, what shuffles and what reaches the Parquet scan."""

import re

import pytest
from pyspark.sql import functions as F

from salestar.plans import reports, star
from salestar.sources.tables import read_staging


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Cached results of other tests would replace the scans these plans check.
    spark.catalog.clearCache()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_is_one_projection_without_shuffle(spark, sf001):
    plan = physical(star.sales_fact(spark, sf001))
    assert "Window" not in plan and "HashAggregate" not in plan and "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "RoundRobinPartitioning" in plan or "Exchange" not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(reports.store_year_sales(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for columns in scans:
        assert "category" not in columns and "sku" not in columns and "customer_code" not in columns


def test_filters_reach_the_scan(spark, sf001):
    df = read_staging(spark, sf001).filter(F.col("store") == "E-commerce").select("line_id")
    plan = physical(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(store,E-commerce\)", plan)


def test_purchase_sequence_never_windows_a_whole_customer(spark, sf001):
    plan = physical(star.profile_parts(spark, sf001).gaps)
    rankings = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)\)", plan)
    assert rankings
    for spec in rankings:
        assert re.match(r"part#\d+L?, customer_id#\d+", spec), spec


def test_lines_are_combined_by_hash_not_by_sorting(spark, sf001):
    plan = physical(star.order_days(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_profile_reads_the_stored_order_days_not_the_lines(spark, sf001):
    plan = physical(star.customer_profile(spark, sf001))
    locations = re.findall(r"FileScan parquet.*?Location: [^\[]*\[([^\],]*)", plan)
    assert any("order_days" in loc for loc in locations)
    assert all("order_days" in loc or "ordered_events" in loc for loc in locations)


def test_first_last_and_retention_share_one_aggregate(spark, sf001):
    plan = physical(star.profile_parts(spark, sf001).retention_by_first_date())
    assert "Join" not in plan

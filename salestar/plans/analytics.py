"""Jobs for approximate reports, customer groups, price outliers and the predictive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestar.config import DEFAULT_ANCHOR_YEAR
from salestar.operators import approx, fact, graph, models, reports
from salestar.plans import star
from salestar.sources.tables import read_staging


def approx_customers_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_by_store_month(star.sales_fact(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_gap_quantiles(star.profile_parts(spark, folder).gaps)


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_skus(star.sales_fact(spark, folder))


def shared_order_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_groups(graph.shared_order_edges(star.sales_fact(spark, folder)))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_outliers(star.sales_fact(spark, folder))


def churn_propensity(spark: SparkSession, folder: str, anchor_year: int = DEFAULT_ANCHOR_YEAR) -> DataFrame:
    from salestar.config import ProfileSettings

    parts = star.profile_parts(spark, folder, ProfileSettings(anchor_year=anchor_year))
    return models.churn_propensity(star.sales_fact(spark, folder), parts.segments(), anchor_year)


def return_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.return_propensity(star.sales_fact(spark, folder))


def category_imputation(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return models.category_imputation(fact.sales_fact(staging), staging)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.forecast_monthly_revenue(models.monthly_store_revenue(star.sales_fact(spark, folder)))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_clusters(star.customer_profile(spark, folder))

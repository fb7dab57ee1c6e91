"""Approximate reports, customer groups and models checked against brute force or held-out data."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salestar.operators import approx, graph, models
from salestar.plans import analytics, star


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return star.sales_fact(spark, sf001).cache()


def test_approx_distinct_customers_within_bound(fact):
    est = approx.approx_customers_by_store_month(fact)
    exact = (
        fact.filter(F.col("has_customer") & F.col("order_date").isNotNull())
        .groupBy("store_label", F.trunc("order_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    joined = exact.join(est, [exact.store_label.eqNullSafe(est.store_label), exact.month == est.month], "full")
    rows = joined.select("exact", "customers").collect()
    assert rows and all(r["exact"] is not None and r["customers"] is not None for r in rows)
    for r in rows:
        assert abs(r["customers"] - r["exact"]) <= max(0.05 * r["exact"], 2)


def test_approx_gap_quantiles_rank_error(spark, sf001):
    gaps = star.profile_parts(spark, sf001).gaps
    est = {r["order_year"]: r for r in approx.approx_gap_quantiles(gaps).collect()}
    values = defaultdict(list)
    for r in gaps.filter(F.col("gap_days").isNotNull() & F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("y"), "gap_days"
    ).collect():
        values[r["y"]].append(r["gap_days"])
    assert set(est) == set(values)
    for year, vs in values.items():
        n = len(vs)
        assert est[year]["gaps"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            a = est[year][col]
            target = math.ceil(q * n)
            below = sum(v < a for v in vs)
            at_most = sum(v <= a for v in vs)
            assert below <= target + 0.01 * n and at_most >= target - 0.01 * n, (year, q)


def test_frequent_skus_match_exact_counts(fact):
    got = {r["sku"]: r["lines"] for r in approx.frequent_skus(fact).collect()}
    sales = fact.filter((F.col("movement") == "sale") & F.col("sku").isNotNull())
    counts = {r["sku"]: r["count"] for r in sales.groupBy("sku").count().collect()}
    total = sum(counts.values())
    for sku, c in counts.items():
        if c >= 0.005 * total:
            assert sku in got
        if c < 0.004 * total:
            assert sku not in got
    for sku, c in got.items():
        assert abs(c - counts[sku]) <= 0.01 * counts[sku]


def test_customer_groups_match_union_find(spark, fact):
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in graph.connected_groups(graph.shared_order_edges(fact)).collect()}
    orders = defaultdict(set)
    for r in fact.filter(F.col("has_customer") & F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct().collect():
        orders[r["order_id"]].add(r["customer_id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in orders.values():
        if len(members) >= 2:
            first, *rest = sorted(members)
            for m in rest:
                a, b = find(first), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    assert got == want


def test_customer_groups_chain(spark):
    # Made-up chain a-b, b-c, ..., a long path needs several label rounds.
    names = [f"c{i:02d}" for i in range(12)]
    edges = []
    for i in range(11):
        edges += [(f"o{i}", names[i]), (f"o{i}", names[i + 1])]
    edges.append(("x", "z1"))
    edges.append(("x", "z2"))
    df = spark.createDataFrame(edges, "order_id string, customer_id string")
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in graph.connected_groups(df).collect()}
    assert all(got[n] == ("c00", 12) for n in names)
    assert got["z1"] == ("z1", 2) and got["z2"] == ("z1", 2)


def test_churn_propensity_holdout_auc(spark, sf001):
    scored = analytics.churn_propensity(spark, sf001)
    assert scored.filter(~F.col("score").between(0, 1)).count() == 0
    assert models.auc(scored.filter("in_holdout")) >= 0.65


def test_return_propensity_is_calibrated(spark, sf001):
    scored = analytics.return_propensity(spark, sf001).filter("in_holdout")
    row = scored.agg(F.avg("score").alias("s"), F.avg(F.col("label").cast("double")).alias("y"), F.count("*").alias("n")).first()
    assert row["n"] > 0 and abs(row["s"] - row["y"]) < 0.02


def test_category_imputation_learns_a_planted_signal(spark):
    from decimal import Decimal

    from salestar.operators import fact as fact_ops
    from tests.fixtures import staging_from

    # Made-up catalogue: the category follows the price level (bags cheap, boots mid, heels dear)
    # and SKUs of one category are bought together; ten SKUs per category lose their category.
    rows, line = [], 0
    levels = {"Bags": 20, "Boots": 200, "Heels": 2000}
    for k, (category, price) in enumerate(levels.items()):
        for j in range(40):
            sku = f"{category[:2]}{j:03d}"
            for o in range(6):
                line += 1
                order = f"{category}-{(j + o) % 40}"
                p = Decimal(price + (j % 7))
                label = None if j < 10 else category
                rows.append((line, order, "2024-01-01", "1", "S", "P", sku, label, p, p, p / 2, 1, 0))
    staging = staging_from(spark, rows)
    lines = fact_ops.sales_fact(staging)
    assert models.category_holdout_accuracy(lines, staging) >= 0.9
    predicted = {r["sku"]: r["predicted_category"] for r in models.category_imputation(lines, staging).collect()}
    assert len(predicted) == 30
    expected = {"Ba": "bags", "Bo": "boots", "He": "heels"}
    assert sum(category == expected[sku[:2]] for sku, category in predicted.items()) >= 27


def test_forecast_backtest(spark, fact):
    history = models.monthly_store_revenue(fact).cache()
    last = history.agg(F.max("month")).first()[0]
    cut = F.add_months(F.lit(last), -3)
    train = history.filter(F.col("month") <= cut)
    forecast = models.forecast_monthly_revenue(train, horizon=3)
    actual = history.filter(F.col("month") > cut)
    joined = forecast.join(actual, [forecast.store_label.eqNullSafe(actual.store_label), forecast.month == actual.month])
    assert joined.count() == actual.count()
    stores = history.select("store_label").distinct().count()
    assert models.forecast_monthly_revenue(history).count() == 3 * stores


def test_customer_clusters(spark, sf001):
    from pyspark.ml.evaluation import ClusteringEvaluator

    clusters = analytics.customer_clusters(spark, sf001)
    assert clusters.select("cluster").distinct().count() == 5
    profile = star.customer_profile(spark, sf001)
    expected = profile.filter((F.col("customer_id") != "unknown") & F.col("last_date").isNotNull()).count()
    assert clusters.count() == expected
    score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(clusters)
    assert score > 0

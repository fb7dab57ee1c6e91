"""Predictive reports trained with Spark MLlib on features built by Spark aggregates.

Features are per-customer, per-line or per-SKU aggregates computed map-side;
models are MLlib estimators that train on distributed DataFrames.  They read
their rows several times, so features are stored once before.  Every model
keeps a deterministic holdout so its quality can be measured on rows it did
not learn from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.config import RETURN, SALE, UNKNOWN
from salestar.plans.storage import new_table_path, write_table

SEED = 7


def _log1p(c) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def _signed_log(c) -> F.Column:
    x = F.coalesce(c.cast("double"), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_table_path(df.sparkSession, name))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row (broadcast, one row by construction)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def _hash_holdout(key: F.Column, buckets: int = 5) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)) == 0


# Churn propensity.

def churn_features(fact: DataFrame, anchor_year: int) -> DataFrame:
    """Per known customer, from lines dated before 1 January of the anchor year only."""
    cutoff = dt.date(anchor_year, 1, 1)
    before = fact.filter(F.col("has_customer") & (F.col("order_date") < F.lit(cutoff)))
    last_year = F.year("order_date") == F.lit(anchor_year - 1)
    return before.groupBy("customer_id").agg(
        F.datediff(F.lit(cutoff), F.max("order_date")).alias("recency_days"),
        F.datediff(F.lit(cutoff), F.min("order_date")).alias("tenure_days"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum(F.when(last_year, F.col("net_revenue"))).alias("revenue_last_year"),
        F.count_distinct(F.when(last_year, F.month("order_date"))).alias("months_last_year"),
        F.count_distinct(F.when(last_year, F.col("order_id"))).alias("orders_last_year"),
        F.sum("return_value").alias("returned"),
        F.avg(F.col("has_discount").cast("double")).alias("discount_rate"),
    )


def churn_propensity(fact: DataFrame, profile: DataFrame, anchor_year: int) -> DataFrame:
    """Score previously active customers' chance of buying in the anchor year.

    Population: known customers who bought in one of the two previous years;
    label: bought in the anchor year.  The model never sees anchor-year lines.
    Customers whose id ends in 3 or 7 are held out from training.
    """
    population = profile.filter(
        (F.col("customer_id") != F.lit(UNKNOWN)) & (F.col("bought_y1") | F.col("bought_y2"))
    ).select(
        "customer_id",
        F.col("bought_y0").alias("label"),
        F.col("customer_id").rlike("[37]$").alias("in_holdout"),
    )
    feats = churn_features(fact, anchor_year)
    data = population.join(feats, "customer_id", "left").select(
        "customer_id",
        "in_holdout",
        "label",
        F.col("label").cast("double").alias("target"),
        _log1p(F.coalesce(F.col("recency_days"), F.lit(3650))).alias("f_recency"),
        _log1p(F.col("tenure_days")).alias("f_tenure"),
        _log1p(F.col("orders")).alias("f_orders"),
        _log1p(F.col("lines")).alias("f_lines"),
        _signed_log(F.col("net_revenue")).alias("f_revenue"),
        _signed_log(F.col("revenue_last_year")).alias("f_revenue_last_year"),
        F.coalesce(F.col("months_last_year"), F.lit(0)).cast("double").alias("f_months_last_year"),
        _log1p(F.col("orders_last_year")).alias("f_orders_last_year"),
        _log1p(F.col("returned")).alias("f_returned"),
        F.coalesce(F.col("discount_rate"), F.lit(0.0)).alias("f_discount_rate"),
    )
    features = [c for c in data.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="target", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(data.filter(~F.col("in_holdout")))
    scored = model.transform(data)
    return scored.select(
        "customer_id",
        "in_holdout",
        "label",
        vector_to_array("probability")[1].alias("score"),
    )


def auc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve of score against label, ties counted half.

    MLlib's evaluator sorts the scores in a distributed way; numBins=0 keeps
    every distinct score as a threshold, so the trapezoid rule counts tied
    pairs half.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


# Return propensity.

def returned_sales(fact: DataFrame) -> DataFrame:
    """Sale lines labelled returned when their order has a return line of the same SKU."""
    returns = (
        fact.filter((F.col("movement") == F.lit(RETURN)) & F.col("order_id").isNotNull() & F.col("sku").isNotNull())
        .select("order_id", "sku")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    sales = fact.filter(F.col("movement") == F.lit(SALE))
    return sales.join(returns, ["order_id", "sku"], "left").withColumn(
        "returned", F.coalesce(F.col("returned"), F.lit(False))
    )


def _rates(lines: DataFrame, key: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed return rate per key and fold, learned from the other folds.

    Fold 0 is the holdout and teaches no fold.  Sums per key and fold are small,
    so totals over a key's folds are taken after they are combined.
    """
    taught = F.col("fold") > 0
    sums = lines.groupBy(key, "fold").agg(
        F.count_if(taught & F.col("returned")).alias("returned"), F.count_if(taught).alias("lines")
    )
    every = Window.partitionBy(key)
    others = lambda c: F.sum(c).over(every) - F.col(c)
    return sums.select(key, "fold", ((others("returned") + prior * weight) / (others("lines") + weight)).alias(f"rate_{key}"))


def return_propensity(fact: DataFrame) -> DataFrame:
    """Per sale line, the modelled chance that it is returned.

    Orders are dealt to five folds by a hash of order_id, one of them held out.
    A line's SKU and store return rates come from the training folds other than
    its own, so they never contain its own label.
    """
    order = F.coalesce(F.col("order_id"), F.col("line_id").cast("string"))
    lines = returned_sales(fact).withColumn("fold", F.pmod(F.xxhash64(order), F.lit(5)))
    lines = lines.withColumn("in_holdout", F.col("fold") == 0).select(
        "line_id", "sku", "store_label", "fold", "in_holdout", "returned", "unit_price", "list_price", "quantity", "has_customer"
    )
    lines = _stored(lines, "labelled_sales")
    prior = lines.filter(~F.col("in_holdout")).agg(F.avg(F.col("returned").cast("double"))).first()[0] or 0.0
    data = lines
    for key in ("sku", "store_label"):
        data = data.join(_rates(lines, key, prior), [key, "fold"], "left")
    data = data.select(
        "line_id",
        "sku",
        "store_label",
        "in_holdout",
        F.col("returned").alias("label"),
        F.col("returned").cast("double").alias("target"),
        F.coalesce(F.col("rate_sku"), F.lit(prior)).alias("f_sku"),
        F.coalesce(F.col("rate_store_label"), F.lit(prior)).alias("f_store"),
        _log1p(F.col("unit_price")).alias("f_price"),
        _log1p(F.col("quantity")).alias("f_quantity"),
        F.coalesce(
            F.when(F.col("list_price") > 0, 1 - F.col("unit_price") / F.col("list_price")), F.lit(0.0)
        ).cast("double").alias("f_discount"),
        F.col("has_customer").cast("double").alias("f_known"),
    )
    data = _stored(data, "return_features")
    features = [c for c in data.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="target", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(data.filter(~F.col("in_holdout")))
    return model.transform(data).select(
        "line_id", "sku", "store_label", "in_holdout", "label",
        vector_to_array("probability")[1].alias("score"),
    )


# Category imputation.

def canonical_category(category: F.Column) -> F.Column:
    """Category text reduced to its class: text before ' / ', trimmed and lower-cased."""
    return F.lower(F.trim(F.split(category, " / ").getItem(0)))


def sku_classes(fact_lines: DataFrame) -> DataFrame:
    """Per SKU with any category: its most frequent canonical category (ties: greatest)."""
    counted = (
        fact_lines.filter(F.col("sku").isNotNull() & F.col("category").isNotNull())
        .groupBy("sku", canonical_category(F.col("category")).alias("klass"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("sku").agg(F.max_by("klass", F.struct("n", "klass")).alias("klass"))


def sku_features(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Per SKU: price level, discount rate, store reach, and the class mix of co-purchased SKUs.

    Co-purchases are counted per order and class first, so an order adds at
    most one row per class it contains, never one row per pair of lines; the
    SKU's own lines are taken out of its order's counts.
    """
    keyed = lines.filter(F.col("sku").isNotNull())
    price = keyed.filter(F.col("unit_price") > 0).groupBy("sku").agg(
        F.expr("percentile_approx(unit_price, 0.5, 1000)").cast("double").alias("median_price"),
        F.avg(F.col("has_discount").cast("double")).alias("discount_rate"),
        F.count_distinct("store_label").alias("stores"),
        F.count(F.lit(1)).alias("lines"),
    )
    sku_orders = keyed.filter(F.col("order_id").isNotNull()).select("order_id", "sku").distinct()
    with_class = sku_orders.join(classes, "sku")
    order_mix = with_class.groupBy("order_id", "klass").agg(F.count(F.lit(1)).alias("n"))
    own = with_class.select("order_id", "sku", F.col("klass").alias("own_klass"))
    co = (
        sku_orders.join(order_mix, "order_id")
        .join(own, ["order_id", "sku"], "left")
        .withColumn("n", F.col("n") - F.when(F.col("klass") == F.col("own_klass"), 1).otherwise(0))
        .filter(F.col("n") > 0)
        .groupBy("sku", "klass")
        .agg(F.sum("n").alias("n"))
    )
    co = _stored(co, "bought_together").groupBy("sku").pivot("klass").agg(F.sum("n"))
    return price.join(co, "sku", "left").na.fill(0)


def _category_model(feats: DataFrame, labelled: DataFrame):
    mix = [c for c in feats.columns if c not in ("sku", "median_price", "discount_rate", "stores", "lines")]
    total = sum((F.col(f"`{c}`") for c in mix), F.lit(0.0)) if mix else F.lit(0.0)
    prepared = feats.select(
        "sku",
        _log1p(F.col("median_price")).alias("f_price"),
        F.col("discount_rate").alias("f_discount"),
        _log1p(F.col("stores")).alias("f_stores"),
        _log1p(F.col("lines")).alias("f_lines"),
        *[F.when(total > 0, F.col(f"`{c}`") / total).otherwise(F.lit(0.0)).alias(f"mix_{i}") for i, c in enumerate(mix)],
    )
    prepared = _stored(prepared, "sku_features")
    columns = [c for c in prepared.columns if c != "sku"]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    indexer = StringIndexer(inputCol="klass", outputCol="target").fit(labelled)
    train = indexer.transform(assembler.transform(prepared.join(labelled, "sku")))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="target", numTrees=100, maxDepth=10, seed=SEED
    ).fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return lambda df: to_label.transform(forest.transform(assembler.transform(df.join(prepared, "sku"))))


def category_imputation(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """Predict a category class for SKUs whose lines never carry a category.

    lines are fact lines (sku, order_id, unit_price, has_discount, store_label);
    staging gives each line's category.  A random forest learns the SKU's
    usual category class from price level, discount rate, store reach and
    the classes of products bought in the same orders.
    """
    classes = _stored(sku_classes(staging), "sku_classes")
    feats = sku_features(lines, classes)
    predict = _category_model(feats, classes)
    targets = lines.filter(F.col("sku").isNotNull()).select("sku").distinct().join(classes, "sku", "left_anti")
    return predict(targets).select(
        "sku", "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def category_holdout_accuracy(lines: DataFrame, staging: DataFrame, buckets: int = 5) -> float:
    """Accuracy on SKUs whose category is hidden from training (one in `buckets`, by hash)."""
    classes = sku_classes(staging).withColumn("in_holdout", _hash_holdout(F.col("sku"), buckets))
    train = classes.filter(~F.col("in_holdout")).drop("in_holdout")
    feats = sku_features(lines, train)
    predict = _category_model(feats, train)
    truth = classes.filter("in_holdout").select("sku", "klass")
    row = predict(truth).agg(F.avg((F.col("klass") == F.col("predicted_category")).cast("double"))).first()
    return float(row[0] or 0.0)


# Monthly revenue forecast.

def monthly_store_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per (store_label, month), with months without lines filled as 0.

    Lines without a store form a store of their own under a NULL label.  A last
    month that the dates do not fill is left out, as its revenue is not final.
    """
    dated = fact.filter(F.col("order_date").isNotNull())
    monthly = dated.groupBy("store_label", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("net_revenue")
    )
    first = F.trunc(F.min("order_date"), "month")
    last = F.add_months(F.trunc(F.date_add(F.max("order_date"), 1), "month"), -1)
    span = dated.agg(first.alias("first"), F.greatest(first, last).alias("last"))
    stores = monthly.select("store_label").distinct()
    grid = attach(stores, span).select(
        F.col("store_label").alias("store"), F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("at")
    )
    same = F.col("store").eqNullSafe(F.col("store_label")) & (F.col("at") == F.col("month"))
    return grid.join(monthly, same, "left").select(
        F.col("store").alias("store_label"), F.col("at").alias("month"), F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue")
    )


def forecast_monthly_revenue(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Per store, a linear trend over all months plus the month-of-year effect.

    The trend is a least-squares line; the seasonal effect is the store's mean
    distance from it in that calendar month.  Returns store_label, month and
    forecast for the `horizon` months after the last month of history.
    """
    store = Window.partitionBy("store_label")
    last = history.agg(F.max("month").alias("last"))
    timed = attach(history, last).withColumn("t", F.months_between("month", "last"))
    fitted = timed.withColumns(
        {
            "slope": F.coalesce(F.regr_slope("net_revenue", "t").over(store), F.lit(0.0)),
            "level": F.coalesce(F.regr_intercept("net_revenue", "t").over(store), F.avg("net_revenue").over(store)),
        }
    )
    distance = F.col("net_revenue") - F.col("level") - F.col("slope") * F.col("t")
    seasons = fitted.groupBy("store_label", "slope", "level", "last").agg(
        *[F.avg(F.when(F.month("month") == m, distance)).alias(f"season_{m}") for m in range(1, 13)]
    )
    future = seasons.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    future = future.withColumn("month", F.add_months("last", F.col("ahead")))
    season = F.array(*[F.coalesce(f"season_{m}", F.lit(0.0)) for m in range(1, 13)])[F.month("month") - 1]
    forecast = F.col("level") + F.col("slope") * F.col("ahead") + season
    return future.select("store_label", "month", F.round(forecast, 4).cast("decimal(38,4)").alias("forecast_net_revenue"))


# Customer clusters.

CLUSTER_FEATURES = ("f_revenue", "f_orders", "f_recency", "f_returns", "f_discount")


def customer_clusters(profile: DataFrame, k: int = 5) -> DataFrame:
    """K-means clusters of known customers on revenue, frequency, recency, returns and discount share."""
    known = profile.filter((F.col("customer_id") != F.lit(UNKNOWN)) & F.col("last_date").isNotNull()).select(
        "customer_id", "total_net_revenue", "order_count", "last_date", "discount_share_pct", "total_return_value"
    )
    known = _stored(known, "clustered_customers")
    latest = known.agg(F.max("last_date").alias("latest"))
    data = attach(known, latest).select(
        "customer_id",
        "total_net_revenue",
        "order_count",
        F.datediff("latest", "last_date").alias("recency_days"),
        "discount_share_pct",
        _signed_log(F.col("total_net_revenue")).alias("f_revenue"),
        _log1p(F.col("order_count")).alias("f_orders"),
        _log1p(F.datediff("latest", "last_date")).alias("f_recency"),
        _log1p(F.col("total_return_value")).alias("f_returns"),
        (F.coalesce(F.col("discount_share_pct"), F.lit(0)) / 100.0).alias("f_discount"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED),
        ]
    )
    model = pipeline.fit(data)
    return model.transform(data).select(
        "customer_id", F.col("cluster").cast("int"), "total_net_revenue", "order_count",
        "recency_days", "discount_share_pct", "features",
    )

"""Customer analytics: totals, yearly revenue, lifecycle, retention and discount affinity.

All inputs are the order-day rows of `orders.order_days` (one row per customer,
order and date), never the raw lines, so each customer-level aggregate reads
rows that were already combined map-side.  Every relation here has one row per
customer_id and they are joined one to one.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar import config
from salestar.config import ProfileSettings
from salestar.functions.numbers import round_ratio
from salestar.operators import orders
from salestar.plans import storage

YEAR_SUFFIXES = ("y0", "y1", "y2")


def customer_summary(days: DataFrame, anchor_year: int = config.DEFAULT_ANCHOR_YEAR) -> DataFrame:
    """One aggregate per customer_id: totals, revenue per year and distinct orders.

    revenue_yk sums net revenue of lines dated in anchor_year - k; other lines add 0,
    so a year is NULL only when all of the customer's lines are review lines of
    that year.
    """
    year = F.year("order_date")
    yearly = {
        f"revenue_{suffix}": F.sum(
            F.when(year == F.lit(anchor_year - k), F.col("net_revenue")).otherwise(F.lit(0))
        ).cast("decimal(38,4)")
        for k, suffix in enumerate(YEAR_SUFFIXES)
    }
    return days.groupBy("customer_id").agg(
        F.sum("net_revenue").cast("decimal(38,4)").alias("total_net_revenue"),
        F.sum("gross_revenue").cast("decimal(38,4)").alias("total_gross_revenue"),
        F.sum("return_value").cast("decimal(38,4)").alias("total_return_value"),
        *[v.alias(k) for k, v in yearly.items()],
        F.count_distinct("order_id").alias("order_count"),
    )


def customer_totals(summary: DataFrame) -> DataFrame:
    return summary.select(
        "customer_id",
        F.lit(1).alias("customer_count"),
        "total_net_revenue",
        "total_gross_revenue",
        "total_return_value",
        "order_count",
    )


def yearly_revenue(summary: DataFrame) -> DataFrame:
    return summary.select("customer_id", *[f"revenue_{s}" for s in YEAR_SUFFIXES])


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def activity_columns() -> dict[str, Column]:
    """bought_yk: positive net revenue in that year; is_active follows the anchor year."""
    cols = {f"bought_{s}": _flag(F.col(f"revenue_{s}") > 0) for s in YEAR_SUFFIXES}
    cols["is_active"] = cols["bought_y0"]
    cols["active_count"] = cols["bought_y0"].cast("int")
    return cols


def lifecycle_columns(revenue_columns=tuple(f"revenue_{s}" for s in YEAR_SUFFIXES)) -> dict[str, Column]:
    """new, recurring, reactivated, lost and refunded flags with 0/1 counters.

    revenue_columns name the net revenue of the anchor year and the two before it.
    """
    y0, y1, y2 = (_flag(F.col(c) > 0) for c in revenue_columns)
    flags = {
        "new": y0 & ~y1 & ~y2,
        "recurring": y0 & y1,
        "reactivated": y0 & ~y1 & y2,
        "lost": ~y0 & (y1 | y2),
        "refunded": _flag((F.col("total_net_revenue") == 0) & (F.col("total_return_value") > 0)),
    }
    cols: dict[str, Column] = {}
    for name, flag in flags.items():
        cols[f"is_{name}"] = flag
        cols[f"{name}_count"] = flag.cast("int")
    return cols


def segment_column(flags: dict[str, Column] | None = None) -> Column:
    """The first true lifecycle flag in priority order, else 'review'.

    flags maps is_new ... is_refunded to columns; by default the columns of those names.
    """
    f = flags or {k: F.col(k) for k in ("is_new", "is_recurring", "is_reactivated", "is_lost", "is_refunded")}
    return (
        F.when(f["is_new"], F.lit(config.SEGMENT_NEW))
        .when(f["is_recurring"], F.lit(config.SEGMENT_RECURRING))
        .when(f["is_reactivated"], F.lit(config.SEGMENT_REACTIVATED))
        .when(f["is_lost"], F.lit(config.SEGMENT_LOST))
        .when(f["is_refunded"], F.lit(config.SEGMENT_REFUNDED))
        .otherwise(F.lit(config.SEGMENT_REVIEW))
    )


def yearly_summary(days: DataFrame, years) -> DataFrame:
    """Per customer: lifetime totals and net revenue for each listed year (revenue_<year>)."""
    year = F.year("order_date")
    return days.groupBy("customer_id").agg(
        F.sum("net_revenue").alias("total_net_revenue"),
        F.sum("return_value").alias("total_return_value"),
        *[
            F.sum(F.when(year == F.lit(y), F.col("net_revenue")).otherwise(F.lit(0))).alias(f"revenue_{y}")
            for y in years
        ],
    )


def segment_for_anchor(anchor_year: int) -> Column:
    """Segment column over a yearly_summary that covers anchor_year and the two years before."""
    cols = lifecycle_columns(tuple(f"revenue_{anchor_year - k}" for k in range(3)))
    return segment_column({k: v for k, v in cols.items() if k.startswith("is_")})


def segments_by_anchor_year(days: DataFrame, anchors) -> DataFrame:
    """Customers per (anchor_year, segment), one profile per anchor year."""
    summary = yearly_summary(days, range(min(anchors) - 2, max(anchors) + 1))
    long = summary.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("anchor_year"), segment_for_anchor(a).alias("segment")) for a in anchors])
        ).alias("s")
    )
    return long.groupBy("s.anchor_year", "s.segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_transitions(days: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Customers per (segment with from_year as anchor, segment with to_year as anchor)."""
    years = range(min(from_year, to_year) - 2, max(from_year, to_year) + 1)
    summary = yearly_summary(days, years)
    return summary.groupBy(
        segment_for_anchor(from_year).alias("from_segment"),
        segment_for_anchor(to_year).alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def customer_activity(summary: DataFrame) -> DataFrame:
    return summary.withColumns(activity_columns()).select(
        "customer_id", "bought_y0", "bought_y1", "bought_y2", "is_active", "active_count"
    )


def lifecycle_flags(summary: DataFrame) -> DataFrame:
    cols = lifecycle_columns()
    return summary.withColumns(cols).select("customer_id", *cols.keys())


def lifecycle_segment(summary: DataFrame) -> DataFrame:
    return (
        summary.withColumns(lifecycle_columns())
        .withColumn("segment", segment_column())
        .select("customer_id", "segment")
    )


def purchase_spans(days: DataFrame) -> DataFrame:
    """Per known customer, date and store label of the first and last line (any movement), and next_gap.

    next_gap counts the days from the first date to the next purchase on a later
    date.  A customer's purchase dates are collected once each, so an array is at
    most as long as the calendar that the lines cover, and all of it comes from
    one aggregate that is combined before the shuffle.
    """
    line = F.struct("order_date", "store_label")
    ends = days.filter(F.col("has_customer")).groupBy("customer_id").agg(
        F.min_by(line, "first_seen").alias("first"),
        F.max_by(line, "last_seen").alias("last"),
        F.collect_set(F.when(F.col("has_sale"), F.col("order_date"))).alias("bought_on"),
    )
    later = F.filter("bought_on", lambda day: day > F.col("first.order_date"))
    return ends.select(
        "customer_id",
        F.col("first.order_date").alias("first_date"),
        F.col("last.order_date").alias("last_date"),
        F.col("first.store_label").alias("first_store_label"),
        F.col("last.store_label").alias("last_store_label"),
        F.datediff(F.array_min(later), "first.order_date").alias("next_gap"),
    )


def retention_columns(horizons=config.DEFAULT_HORIZONS) -> dict[str, Column]:
    """retained_N: a purchase 1 to N days after the first date, for each horizon, with 0/1 counters."""
    flags = {f"retained_{n}": _flag(F.col("next_gap") <= n) for n in horizons}
    return flags | {f"{name}_count": flag.cast("int") for name, flag in flags.items()}


def average_purchase_gap(gaps: DataFrame) -> DataFrame:
    """Exact mean of each customer's non-NULL gap_days, rounded once to 2 places."""
    return gaps.groupBy("customer_id").agg(
        round_ratio(F.sum("gap_days"), F.count("gap_days"), 2)
        .cast("decimal(12,2)")
        .alias("avg_gap_days")
    )


def order_discount_status(days: DataFrame) -> DataFrame:
    """One row per order (NULL ids form one group): discounted or not, and its owner.

    The owner is the customer of the lowest line_id among discounted lines if
    the order has any, else among all its lines.
    """
    discounted_first = F.when(
        F.col("first_discount_line").isNotNull(),
        F.struct(F.col("first_discount_line").alias("line"), F.col("customer_id").alias("cust")),
    )
    any_first = F.struct(F.col("first_line").alias("line"), F.col("customer_id").alias("cust"))
    status = days.groupBy("order_id").agg(
        F.max("has_discount").alias("has_discount"),
        F.min(discounted_first).alias("discount_owner"),
        F.min(any_first).alias("any_owner"),
    )
    return status.select(
        "order_id",
        F.coalesce(F.col("discount_owner.cust"), F.col("any_owner.cust")).alias("customer_id"),
        "has_discount",
    )


def discount_order_counts(status: DataFrame) -> DataFrame:
    """Owned orders with and without a discount per customer; NULL order ids not counted."""
    known = F.col("order_id").isNotNull()
    return status.groupBy("customer_id").agg(
        F.count(F.when(known & F.col("has_discount"), F.lit(1))).alias("discounted_orders"),
        F.count(F.when(known & ~F.col("has_discount"), F.lit(1))).alias("undiscounted_orders"),
    )


def discount_affinity_columns(threshold: float) -> dict[str, Column]:
    """Share of discounted orders, rounded once to a whole percent, and the flag on it."""
    share = round_ratio(F.col("discounted_orders") * F.lit(100), F.col("order_count"), 0).cast("int")
    flag = share >= F.lit(threshold)
    return {
        "discount_share_pct": share,
        "is_discount_customer": flag,
        "discount_customer_count": flag.cast("int"),
    }


def discount_affinity(
    totals: DataFrame, counts: DataFrame, threshold: float = config.DEFAULT_DISCOUNT_THRESHOLD
) -> DataFrame:
    cols = discount_affinity_columns(threshold)
    return (
        totals.select("customer_id", "order_count")
        .join(counts, "customer_id", "left")
        .select("customer_id", *[v.alias(k) for k, v in cols.items()])
    )


def profile_columns(horizons) -> list[str]:
    return [
        "customer_id", "customer_count", "total_net_revenue", "total_gross_revenue",
        "total_return_value", "revenue_y0", "revenue_y1", "revenue_y2", "order_count",
        "bought_y0", "bought_y1", "bought_y2", "is_active", "active_count",
        "is_new", "new_count", "is_recurring", "recurring_count", "is_reactivated",
        "reactivated_count", "is_lost", "lost_count", "is_refunded", "refunded_count",
        "segment", "avg_gap_days", "first_store_label", "last_store_label", "first_date",
        "last_date",
        *[f"retained_{n}" for n in horizons],
        *[f"retained_{n}_count" for n in horizons],
        "discounted_orders", "undiscounted_orders", "discount_share_pct",
        "is_discount_customer", "discount_customer_count",
    ]


class ProfileParts:
    """The relations a customer profile is assembled from, built from the order-day rows.

    Building them together lets the profile, and any report over its parts,
    share one scan of the lines and one shuffle of the order-day rows.  Each part
    is built when first asked for.
    """

    def __init__(
        self,
        days: DataFrame,
        settings: ProfileSettings = ProfileSettings(),
        materialize: bool = False,
        order_rows: DataFrame | None = None,
        gaps: DataFrame | None = None,
    ):
        """materialize=True stores the order-day rows as a Parquet table in the shared work folder.

        The parts read those rows through different column subsets, which Spark
        cannot serve from one shuffle; storing them makes the lines be scanned
        and combined once, and every part reads only the stored columns it
        needs.  Reading the table back also cuts the lineage, so a lost
        executor recomputes from the stored rows, not from the lines.

        Where days covers only some customers, order_rows are the order-day rows
        of all orders that these customers take part in; they decide who owns an
        order.  gaps are the customers' order gaps, where these are stored already.
        """
        self.settings = settings
        if materialize:
            spark = days.sparkSession
            days = storage.write_table(days, storage.new_table_path(spark, "order_days"))
        self.days = days
        self.order_rows = order_rows or days
        self.stored_gaps = gaps

    @cached_property
    def summary(self) -> DataFrame:
        return customer_summary(self.days, self.settings.anchor_year)

    @cached_property
    def events(self) -> DataFrame:
        return orders.purchase_events(self.days)

    @cached_property
    def sequence(self) -> DataFrame:
        return orders.sequenced_events(self.events)

    @cached_property
    def gaps(self) -> DataFrame:
        return self.stored_gaps or orders.gaps_from_sequence(self.sequence)

    @cached_property
    def spans(self) -> DataFrame:
        return purchase_spans(self.days)

    @cached_property
    def first_last(self) -> DataFrame:
        return self.spans.drop("next_gap")

    @cached_property
    def retention(self) -> DataFrame:
        return self.spans.select("customer_id", *[c.alias(name) for name, c in retention_columns(self.settings.horizons).items()])

    @cached_property
    def order_status(self) -> DataFrame:
        return order_discount_status(self.order_rows)

    @cached_property
    def discount_counts(self) -> DataFrame:
        return discount_order_counts(self.order_status)

    def segments(self) -> DataFrame:
        """Profile columns that come from the per-customer summary alone.

        customer_id, customer_count, totals, yearly revenue, order_count,
        activity, lifecycle flags and segment: the same rows and values as the
        full profile, without the joins that add gaps, retention and discounts.
        """
        return _with_segments(self.summary)

    def retention_by_first_date(self) -> DataFrame:
        """First date, first store and retention flags for every customer with lines of a known customer."""
        return self.spans.withColumns(retention_columns(self.settings.horizons)).drop("last_date", "last_store_label", "next_gap")

    def with_lasting(self, customers: DataFrame) -> DataFrame:
        """customers with the profile columns that hold for any anchor year: gap, first and last purchase, retention, discounts."""
        spans = self.spans.withColumns(retention_columns(self.settings.horizons)).drop("next_gap")
        parts = (average_purchase_gap(self.gaps), spans, self.discount_counts)
        return reduce(lambda left, right: left.join(right, "customer_id", "left"), parts, customers)

    def profile(self) -> DataFrame:
        return assemble_profile(self.with_lasting(self.summary), self.settings)


def _with_segments(summary: DataFrame) -> DataFrame:
    return (
        summary.withColumn("customer_count", F.lit(1))
        .withColumns(activity_columns())
        .withColumns(lifecycle_columns())
        .withColumn("segment", segment_column())
    )


def assemble_profile(summary: DataFrame, settings: ProfileSettings) -> DataFrame:
    """The profile from one anchor year's summary, joined with the columns that hold for any year."""
    retention_defaults = {
        **{f"retained_{n}": F.coalesce(F.col(f"retained_{n}"), F.lit(False)) for n in settings.horizons},
        **{f"retained_{n}_count": F.coalesce(F.col(f"retained_{n}_count"), F.lit(0)) for n in settings.horizons},
    }
    columns = {**retention_defaults, **discount_affinity_columns(settings.threshold)}
    return _with_segments(summary).withColumns(columns).select(*profile_columns(settings.horizons))


def customer_profile(days: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Profile every customer_id of the fact, including the one 'unknown' row."""
    return ProfileParts(days, settings).profile()


def profile_history(days: DataFrame, anchor_years: tuple[int, ...]) -> DataFrame:
    """The profile of every customer for each anchor year, with an anchor_year column first.

    What does not depend on the year is computed and stored once.
    """
    spark = days.sparkSession
    lasting = ProfileParts(days).with_lasting(days.select("customer_id").distinct())
    lasting = storage.write_table(lasting, storage.new_table_path(spark, "lasting_profile"))
    profiles = [
        assemble_profile(customer_summary(days, year).join(lasting, "customer_id"), ProfileSettings(anchor_year=year)).select(F.lit(year).alias("anchor_year"), "*")
        for year in anchor_years
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers that only one of two profiles has, or whose rows differ in any column."""
    row = F.struct(*[c for c in old.columns if c != "customer_id"])
    sides = old.select("customer_id", row.alias("old")).join(new.select("customer_id", row.alias("new")), "customer_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "customer_id",
        change.alias("change"),
        F.col("old.segment").alias("old_segment"),
        F.col("new.segment").alias("new_segment"),
        F.col("old.total_net_revenue").alias("old_net_revenue"),
        F.col("new.total_net_revenue").alias("new_net_revenue"),
    )


def among(rows: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows whose column has one of the values in keys, NULL included."""
    wanted = keys.select(F.col(column).alias("_wanted"))
    return rows.join(wanted, F.col(column).eqNullSafe(F.col("_wanted")), how)


def profile_changes_between(old_days: DataFrame, new_days: DataFrame, changed: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """The profile changes between two states of the order-day rows, without building both profiles in full.

    changed holds the order_id and customer_id of all lines that differ, as they
    were before and after.  Most changes show in a customer's revenue.  Full
    profiles are only compared for other customers with changed lines, and for
    those who own an order with changed lines.
    """
    store = lambda rows, name: storage.write_table(rows, storage.new_table_path(rows.sparkSession, name))
    sides = (old_days, new_days)
    found = store(profile_changes(*(ProfileParts(days, settings).segments().drop("order_count") for days in sides)), "revenue_changes")
    owners = [order_discount_status(among(days, changed.select("order_id").distinct(), "order_id")).select("customer_id") for days in sides]
    touched = reduce(DataFrame.unionByName, owners, changed.select("customer_id")).distinct()
    rest = store(touched.join(found, "customer_id", "left_anti"), "customers_to_compare")
    profiles = []
    for days in sides:
        own = store(days.join(rest, "customer_id", "left_semi"), "days_to_compare")
        parts = ProfileParts(own, settings, order_rows=among(days, own.select("order_id").distinct(), "order_id"))
        profiles.append(parts.profile())
    return found.unionByName(profile_changes(*profiles))


def dim_customer(fact: DataFrame, profile: DataFrame) -> DataFrame:
    """Known customers with their segment; no 'unknown' member for anonymous lines."""
    known = fact.filter(F.col("has_customer")).select("customer_id").distinct()
    return known.join(
        profile.select("customer_id", "segment", "customer_count"), "customer_id", "left"
    )

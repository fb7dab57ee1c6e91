"""Purchase events, their sequence per customer and the days between purchases.

A customer's history can be huge (a walk-in account holds a large share of all
lines, many of them undated), so no window here spans a whole customer.  The
events are sorted once into a stored table, whose parts Spark cuts by size, also
within a customer.  They are numbered within their part; a small table with one
row per part carries on the count and the last event of a customer who
continues from one part into the next.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.config import SALE
from salestar.plans.storage import new_table_path, write_table

# monotonically_increasing_id counts rows within a part in its lower 33 bits.
PART_BITS = 33


def line_moment(order_date: Column, order_ts: Column, line_id: Column) -> Column:
    """A number that sorts lines by (order_date, order_ts, line_id), NULLs first.

    Days count from 1 at 0001-01-01, with 86,401 ticks each: one for lines without
    a time and one per second; the line id fills the lowest 64 bits.  Hash
    aggregation can keep the least and greatest of such numbers, which it cannot
    for structs.
    """
    second = (F.hour(order_ts) * 60 + F.minute(order_ts)) * 60 + F.second(order_ts)
    day = F.unix_date(order_date).cast("bigint") + 719_163
    tick = F.coalesce(day * 86_401 + F.coalesce(second + 1, F.lit(0)), F.lit(0)).cast("decimal(13,0)")
    return tick * F.lit(Decimal(1 << 64)) + line_id.cast("decimal(20,0)") + F.lit(Decimal(1 << 63))


def order_days(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact per (customer_id, has_customer, order_id, order_date, store_label).

    Every customer-level relation is an associative reduction of these rows, so
    the lines are scanned and shuffled once, already combined map-side, and rows
    of further lines can simply be appended.  Columns: the five keys, sums of
    net_revenue, gross_revenue and return_value, has_sale, has_discount,
    first_discount_line, first_line, and first_seen and last_seen, the least and
    greatest line_moment.
    """
    lines = fact.withColumn("moment", line_moment(F.col("order_date"), F.col("order_ts"), F.col("line_id")))
    return lines.groupBy("customer_id", "has_customer", "order_id", "order_date", "store_label").agg(
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("return_value").alias("return_value"),
        F.max(F.col("movement") == F.lit(SALE)).alias("has_sale"),
        F.max("has_discount").alias("has_discount"),
        F.min(F.when(F.col("has_discount"), F.col("line_id"))).alias("first_discount_line"),
        F.min("line_id").alias("first_line"),
        F.min("moment").alias("first_seen"),
        F.max("moment").alias("last_seen"),
    )


def purchase_events(days: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_id, order_date) of sale lines with a known customer.

    NULL order ids and dates are values of their own.
    """
    return days.filter(F.col("has_customer") & F.col("has_sale")).select("customer_id", "order_id", "order_date").distinct()


def _carried_over(ordered: DataFrame) -> DataFrame:
    """For each part, how often the customer who ends the parts before it was seen there, and that customer's last event."""
    last = ordered.groupBy("part").agg(F.max("place").alias("place"))
    ends = ordered.join(F.broadcast(last), ["part", "place"])
    sizes = ordered.join(F.broadcast(ends.select("part", "customer_id")), ["part", "customer_id"]).groupBy("part", "customer_id").agg(F.count("place").alias("n"))
    return ends.join(sizes, ["part", "customer_id"]).select(
        "customer_id",
        F.lead("part").over(Window.orderBy("part")).alias("part"),
        F.sum("n").over(Window.partitionBy("customer_id").orderBy("part")).alias("earlier"),
        F.col("order_id").alias("last_id"),
        F.col("order_date").alias("last_date"),
    )


def sequenced_events(events: DataFrame) -> DataFrame:
    """Events with order_seq, their number per customer by (order_date, order_id), NULLs first.

    prev_id and prev_date are the order and date of the event before.  The sorted
    events are stored, so this runs when called.
    """
    ordered = events.sort("customer_id", "order_date", "order_id").withColumn("place", F.monotonically_increasing_id())
    ordered = write_table(ordered, new_table_path(events.sparkSession, "ordered_events")).withColumn("part", F.shiftright("place", PART_BITS))
    in_part = Window.partitionBy("part", "customer_id").orderBy("place")
    numbered = ordered.select(
        "*",
        F.row_number().over(in_part).alias("nth"),
        F.lag("order_id").over(in_part).alias("id_before"),
        F.lag("order_date").over(in_part).alias("date_before"),
    )
    first = F.col("nth") == 1
    return numbered.join(F.broadcast(_carried_over(ordered)), ["part", "customer_id"], "left").select(
        "customer_id",
        "order_id",
        "order_date",
        (F.col("nth") + F.coalesce("earlier", F.lit(0))).cast("int").alias("order_seq"),
        F.when(first, F.col("last_id")).otherwise(F.col("id_before")).alias("prev_id"),
        F.when(first, F.col("last_date")).otherwise(F.col("date_before")).alias("prev_date"),
    )


def purchase_sequence(events: DataFrame) -> DataFrame:
    """order_seq: position from 1 of each event in its customer's history."""
    return sequenced_events(events).select("customer_id", "order_id", "order_date", "order_seq")


def order_gaps(events: DataFrame) -> DataFrame:
    """Each event with the previous event when that is a different, known order.

    prev_order_id, prev_order_date, prev_order_seq and gap_days are NULL for a
    customer's first event and whenever the previous event has the same order
    or either order id is NULL; there is no search further back.
    """
    return gaps_from_sequence(sequenced_events(events))


def gaps_from_sequence(seq: DataFrame) -> DataFrame:
    keep = (
        (F.col("order_seq") > 1)
        & F.col("prev_id").isNotNull()
        & F.col("order_id").isNotNull()
        & (F.col("prev_id") != F.col("order_id"))
    )
    return seq.select(
        "customer_id",
        "order_id",
        "order_date",
        "order_seq",
        F.when(keep, F.col("prev_id")).alias("prev_order_id"),
        F.when(keep, F.col("prev_date")).alias("prev_order_date"),
        F.when(keep, F.col("order_seq") - 1).cast("int").alias("prev_order_seq"),
        F.when(keep, F.datediff("order_date", "prev_date")).cast("int").alias("gap_days"),
    )


def multi_date_orders(events: DataFrame) -> DataFrame:
    """Known customers' orders whose sale events fall on two or more dates."""
    return (
        events.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("date_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .filter(F.col("date_count") >= 2)
    )

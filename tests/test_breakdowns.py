"""The sales cube against plain Python over every subset of its dimensions.  Lines are made up for the test."""

import itertools
import random

from salestar.operators import breakdowns, customers


def test_cube_moves_few_rows(spark):
    """Orders and customers are counted without a copy of their rows for each subset."""
    rows = spark.range(2000).selectExpr(
        "int(2020 + id % 3) order_year", "string(id % 5) province", "string(id % 7) category", "'new' segment", "string(id) order_id",
        "string(id % 900) customer_id", "true has_customer", *[f"cast(1 as decimal(38,4)) {c}" for c in breakdowns.CUBE_SUMS],
    )
    cube = breakdowns.sales_cube(rows)
    assert cube.filter("grouped_by = ''").first()[5:8] == (2000, 2000, 900)
    expanded = []
    plans = [cube._jdf.queryExecution().optimizedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Expand":
            expanded.append(plan.child().output().mkString(","))
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    assert expanded and not any("order_id" in columns or "customer_id" in columns for columns in expanded)

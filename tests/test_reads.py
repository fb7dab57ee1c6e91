"""Models read the lines they learn from a fixed number of times, however often they pass over their features."""

import random
from decimal import Decimal

import pytest

from salestar.operators import customers, fact, models, orders
from tests.fixtures import staging_from


def counted(df):
    """df, and a counter of the rows that were read from it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), rows


@pytest.fixture(scope="module")
def staging(spark):
    """Made-up lines: sales, some returned, of products with and without a category."""
    rng, rows = random.Random(5), []
    for n in range(200):
        sku, back = rng.randrange(20), n % 6 == 5
        category = None if sku == 0 else ("Bags", "Shoes")[sku % 2]
        order = rows[-1][1] if back else f"O{rng.randrange(80)}"
        sku = rows[-1][6] if back else f"K{sku}"
        day = f"2024-0{rng.randrange(1, 9)}-11 10:00:00"
        rows.append((n, order, day, f"{rng.randrange(30)}.0", "North", "SP", sku, category, Decimal(90), Decimal(rng.randrange(50, 90)), Decimal(40), int(not back), -int(back)))
    return staging_from(spark, rows).localCheckpoint()


def test_category_imputation(staging):
    lines, rows = counted(fact.sales_fact(staging))
    assert models.category_imputation(lines, staging).count() <= 1
    assert rows.value <= 8 * 200


def test_return_propensity(staging):
    lines, rows = counted(fact.sales_fact(staging))
    assert models.return_propensity(lines).count() > 100
    assert rows.value <= 2 * 200


def test_customer_clusters(staging):
    profile = customers.customer_profile(orders.order_days(fact.sales_fact(staging))).localCheckpoint()
    read, rows = counted(profile)
    assert models.customer_clusters(read).count() > 20
    assert rows.value == profile.count()

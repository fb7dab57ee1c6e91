import pytest

from salestar.operators.fact_sql import SALES_FACT_SQL
from salestar.plans import star
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sales_fact_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(star.sales_fact(spark, folder), folder, SALES_FACT_SQL)

"""A small staging table made up for the tests, with the edge cases each line exercises."""

from decimal import Decimal

from salestar.schema import STAGING_SCHEMA

D = Decimal

# Made-up order lines: codes with and without '.0', zero and missing prices,
# a return in the next year, an order on two dates, an undated line, a line
# without customer/store/SKU, a review line and an order shared by two customers.
GOLDEN_ROWS = [
    (1, "O01", "2024-01-01 10:00:00", "1.0", "North", "SP", "K1", "Bags", D(100), D(80), D(50), 2, 0),
    (2, "O01", "2024-01-01 10:00:00", "1.0", "North", "SP", "K2", None, D(0), D(30), None, 1, 0),
    (3, "O02", "2024-01-31 09:00:00", "1", "North", "SP", "K1", "Shoes", D(100), D(110), D(50), 1, 0),
    (4, "O03", "2024-01-31 18:00:00", "1.0", "South", "RJ", "K1", "Bags", D(100), D(100), D(50), 1, 0),
    (5, "O04", "2023-03-01 10:00:00", "2.0", "North", "SP", "K1", None, D(100), D(100), D(50), 1, 0),
    (6, "O04", "2023-04-01 10:00:00", "2.0", "North", "SP", "K1", "Bags", None, D(100), D(0), 1, 0),
    (7, "O05", "2024-03-01 10:00:00", "2.0", "South", "RJ", "K1", "Bags", D(100), D(90), D(50), 1, 0),
    (8, "O06", "2022-06-01 10:00:00", "3.0", "North", "SP", "K1", "Bags", D(100), D(100), D(50), 1, 0),
    (9, "O07", "2024-06-01 10:00:00", "3.0", "North", "SP", "K1", "Bags", D(100), D(100), D(50), 1, 0),
    (10, "O08", "2023-12-20 10:00:00", "4.0", "North", "SP", "K1", "Bags", D(100), D(80), D(50), 1, 0),
    (11, "O09", "2024-01-05 10:00:00", "4.0", "South", "RJ", "K1", "Bags", D(100), D(80), D(50), 0, -1),
    (12, "O10", "2024-05-01 10:00:00", "5.0", "North", "SP", "K1", "Bags", D(100), D(110), D(50), 1, 0),
    (13, "O10", "2024-05-02 10:00:00", "5.0", "North", "SP", "K1", "Bags", D(100), D(110), D(50), 0, -1),
    (14, "O11", "2024-07-01 10:00:00", "6.0", "North", "SP", "K1", "Bags", D(100), D(100), D(50), 0, -1),
    (15, "O12", "2024-08-01 10:00:00", None, None, "SP", None, None, D(10), D(10), D(4), 1, 0),
    (16, "O13", "2024-09-01 10:00:00", "7.0", "East", None, "K1", "Bags", D(100), D(80), D(50), 1, -1),
    (17, "O14", None, "8.0", "North", "SP", "K1", "Bags", D(100), D(0), D(50), 1, 0),
    (18, "O15", "2024-10-01 10:00:00", "8.0", "North", "SP", "K1", "Bags", D(100), D(100), D(50), 1, 0),
    (19, "O01", "2024-01-01 10:00:00", "9.0", "North", "SP", "K1", "Bags", D(100), D(100), D(50), 1, 0),
]


def golden_staging(spark):
    return spark.createDataFrame(GOLDEN_ROWS, STAGING_SCHEMA)


def staging_from(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)

"""Retail sales analytics on Spark: staging, sales fact, star schema and customer profiles."""

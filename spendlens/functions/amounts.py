"""Aggregations over signed amounts. Credits are negative, and amounts are nullable."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

SIGNED_SUM_COLUMNS = ["total_sum", "positive_sum", "negative_sum", "row_count"]


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0.0))


def signed_sums() -> list[Column]:
    """Aggregate net total (null if all amounts are), payments, credits (negative) and row count."""
    return [
        expr("sum(amount) AS total_sum"),
        expr("sum(if(amount > 0, amount, 0)) AS positive_sum"),
        expr("sum(if(amount < 0, amount, 0)) AS negative_sum"),
        expr("count(*) AS row_count"),
    ]


def rollup_signed_sums() -> list[Column]:
    """Roll up the aggregates produced by ``signed_sums``."""
    return [expr(f"sum({name}) AS {name}") for name in SIGNED_SUM_COLUMNS]

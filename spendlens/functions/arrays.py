"""Column expressions for small arrays, such as those with one element per calendar year."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, shiftright, sort_array, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]


def sorted_median(values: Column | str) -> Column:
    """Return the median of an ascending array with no nulls, or null if the array is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def sorted_abs_deviations(values: Column | str, centre: Column) -> Column:
    """Return the absolute deviations from ``centre`` in ascending order."""
    return sort_array(transform(values, lambda value: F.abs(value - centre)))


def collect_list_ordered(order_col: str, value_col: str) -> Column:
    """Collect a small group's values into an array sorted by ``order_col``."""
    return expr(
        f"sort_array(collect_list(struct({order_col} AS place, {value_col} AS value))).value"
    )

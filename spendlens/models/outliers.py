"""Rank individual lines whose amount is an outlier for their buyer, vendor and category.

Amounts are compared on a log10 scale. Each series is fitted without its most extreme line, so an
outlier cannot mask itself by shifting the mean. Estimates for small series shrink towards what the
vendor charges other buyers in that category, which in turn shrinks towards the category mean. The
model needs only counts and sums, so it is fitted with one aggregation of the ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from spendlens.operators.ranking import number_rows
from spendlens.schema import FIELDS, NAME_FIELDS
from spendlens.storage.lookup import count_keys, join_lookup
from spendlens.storage.scratch import materialize, materialize_for_join

MIN_SCORE = 4.0

_SERIES_KEY = [f"{name}_key" for name in NAME_FIELDS]
# The weight, in lines, of the category's variance when it is pooled with a series' own.
_SPREAD_PRIOR_LINES = 4
# The prior variance of a category's log10 amounts.
_PRIOR_VARIANCE = 0.25


def find_outlier_lines(ledger: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Rank the lines that are at least ``min_score`` standard deviations from their ``usual_amount``.

    A series' highest score always belongs to its minimum or maximum, so only the few series in
    which one of those reaches the threshold are joined back to the ledger.
    """
    model = fit_amount_baselines(ledger)
    candidates = model.filter(
        f"greatest({_outlier_score('lowest')}, {_outlier_score('highest')}) >= {min_score}"
    )
    key_counts = model.withColumnRenamed("peer_lines", "line_count")
    scored = (
        join_lookup(
            _with_magnitude(ledger),
            materialize_for_join(candidates),
            _SERIES_KEY,
            key_counts,
        )
        .selectExpr(
            *FIELDS,
            "peer_lines",
            "pow(10, usual) AS usual_amount",
            "if(magnitude > usual, 'larger', 'smaller') AS departure",
            f"{_outlier_score('magnitude')} AS outlier_score",
        )
        .filter(f"outlier_score >= {min_score}")
    )
    ranked = number_rows(scored, [], [desc("outlier_score"), *FIELDS])
    return ranked.select("pos", *scored.columns)


def fit_amount_baselines(ledger: DataFrame) -> DataFrame:
    """Fit each series' expected log10 amount (``usual``) and predictive variance (``uncertainty``)."""
    smoothed_mean_sql = "(mean * lines + prior_mean) / (lines + 1)"
    trimmed_squares_sql = "greatest(squares - pow(extreme - mean, 2) * lines / greatest(peer_lines, 1), 0)"
    return materialize(
        _with_priors(_series_moments(ledger))
        .selectExpr(
            "*",
            f"if(highest - {smoothed_mean_sql} >= {smoothed_mean_sql} - lowest, highest, lowest) AS extreme",
            "lines - 1 AS peer_lines",
            f"greatest(lines - 2, 0) + {_SPREAD_PRIOR_LINES} AS freedom",
        )
        .selectExpr(
            "*",
            "mean * lines - extreme AS peer_sum",
            f"({trimmed_squares_sql} + {_SPREAD_PRIOR_LINES} * line_variance) / freedom AS variance",
        )
        .selectExpr("*", "1 / prior_variance + peer_lines / variance AS precision")
        .selectExpr(
            *_SERIES_KEY,
            "lowest",
            "highest",
            "peer_lines",
            "freedom",
            "(prior_mean / prior_variance + peer_sum / variance) / precision AS usual",
            "variance + 1 / precision AS uncertainty",
        )
    )


def _outlier_score(magnitude_col: str) -> str:
    """Return SQL for a log10 amount's distance from the baseline, in standard deviations.

    A variance estimated from few lines is uncertain, so the distance follows Student's t. It is
    converted to a z-score with the approximation of Wallace (1959) to make all series comparable.
    """
    return f"sqrt((freedom - 0.5) * log1p(pow({magnitude_col} - usual, 2) / uncertainty / freedom))"


def _with_magnitude(ledger: DataFrame) -> DataFrame:
    """Add join keys and the log10 ``magnitude``, keeping only finite, non-zero amounts.

    Null names become empty strings in the keys, and credits use their absolute amount.
    """
    return ledger.filter("amount != 0 AND abs(amount) < double('inf')").selectExpr(
        *FIELDS,
        *(f"nvl({name}, '') AS {key}" for name, key in zip(NAME_FIELDS, _SERIES_KEY)),
        "log10(abs(amount)) AS magnitude",
    )


def _series_moments(ledger: DataFrame) -> DataFrame:
    return materialize(
        _with_magnitude(ledger)
        .groupBy(*_SERIES_KEY)
        .agg(
            expr("count(*) AS lines"),
            expr("avg(magnitude) AS mean"),
            expr("var_pop(magnitude) * count(*) AS squares"),
            expr("min(magnitude) AS lowest"),
            expr("max(magnitude) AS highest"),
        )
    )


def _with_priors(moments: DataFrame) -> DataFrame:
    """Add priors estimated from each series' category and its vendor's other buyers in it."""
    # Cap the weight so that one very large series cannot dominate its category's variance.
    weight_sql = f"least(lines - 1, {_SPREAD_PRIOR_LINES})"
    weighted_variance_sql = f"sum(squares / greatest(lines - 1, 1) * {weight_sql})"
    category_priors = moments.groupBy("category_key").agg(
        expr("avg(mean) AS category_mean"),
        expr(
            f"({weighted_variance_sql} + {_PRIOR_VARIANCE}) / (sum({weight_sql}) + 1) AS line_variance"
        ),
        expr(
            f"(var_pop(mean) * count(*) + {_PRIOR_VARIANCE}) / count(*) AS prior_variance"
        ),
    )
    vendor_category_key = ["vendor_key", "category_key"]
    vendor_priors = moments.groupBy(*vendor_category_key).agg(
        expr("count(*) AS buyers"), expr("sum(mean) AS buyer_means")
    )
    with_priors = moments
    for priors, key in (
        (vendor_priors, vendor_category_key),
        (category_priors, ["category_key"]),
    ):
        with_priors = join_lookup(
            with_priors, materialize_for_join(priors), key, count_keys(moments, key)
        )
    prior_mean = expr("(buyer_means - mean + category_mean) / buyers")
    return with_priors.withColumn("prior_mean", prior_mean)

"""Customer lifetime value from a discrete-time, monthly "buy till you die" model.

Each month a customer churns permanently with one probability and, if still active, visits with
another (Fader, Hardie and Shang, 2010). Both probabilities vary by customer; their joint
distribution is fitted as mixture weights on a grid. Three month counts are sufficient statistics
for a visit history, so customers are grouped by that pattern. Each fitting iteration is a single
aggregation over the patterns, and each pattern's forecast is joined back to its customers.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
    zeroifnull,
    zip_with,
)

from pitlake.functions import money
from pitlake.functions.months import month_number, date_to_month_number
from pitlake.functions.status import is_completed
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize, materialize_step

_PATTERN_COLUMNS = ["repeat_months", "loyal_months", "silent_months"]
_FORECAST_COLUMNS = [
    "alive",
    "any_visit",
    "visits",
    "visits_squared",
    "squared_discounts",
]
_VISIT, _LEAVE = (
    axis.ravel()
    for axis in np.meshgrid(
        1 / (1 + np.exp(np.linspace(-4, 5, 16))), np.geomspace(0.002, 0.5, 9)
    )
)
_EM_ITERATIONS = 20
# A customer's average order value is smoothed with this many pseudo-orders at the global mean.
_PRIOR_ORDERS = 5


def predict_lifetime_values(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    horizon_months: int = 240,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Predict lifetime value from completed orders up to ``as_of``, one row per customer with any.

    ``expected_value`` is the discounted spend after that month and ``value_stddev`` is its standard
    deviation. ``value_low`` and ``value_high`` are the estimated 10th and 90th percentiles.
    ``nome`` is null for unregistered customers.
    """
    histories = materialize(_build_customer_histories(orders, as_of))
    visit_forecasts = materialize_step(
        _forecast_visits, histories, horizon_months, (1 + yearly_discount) ** (-1 / 12)
    )
    monthly_spend, relative_variance = _estimate_monthly_spend(histories)
    mean = monthly_spend * col("visits")
    # Account for both uncertainty in the customer's mean spend and monthly variance around it.
    estimate_variance = relative_variance / (col("active_months") + _PRIOR_ORDERS)
    second_moment = monthly_spend**2 * (
        col("visits_squared") * (1 + estimate_variance)
        + col("squared_discounts") * relative_variance
    )
    return (
        skew_aware_join(histories, visit_forecasts, _PATTERN_COLUMNS)
        .join(customers.select("cliente_id", "nome"), "cliente_id", "left")
        .select(
            "cliente_id",
            "nome",
            "total_visitas",
            "gasto_total",
            col("alive").alias("active_probability"),
            mean.alias("expected_value"),
            sqrt(greatest(second_moment - mean**2, lit(0.0))).alias("value_stddev"),
            _estimate_spend_quantile(0.1, mean, second_moment).alias("value_low"),
            _estimate_spend_quantile(0.9, mean, second_moment).alias("value_high"),
        )
    )


def _build_customer_histories(orders: DataFrame, as_of: date) -> DataFrame:
    return (
        orders.where(is_completed() & (col("data_entrada") <= as_of))
        .groupBy(
            "cliente_id", (date_to_month_number(as_of) - month_number()).alias("age")
        )
        .agg(count("*").alias("orders"), money.total("valor_total").alias("spend"))
        .groupBy("cliente_id")
        .agg(
            (count("*") - 1).alias("repeat_months"),
            (F.max("age") - F.min("age")).alias("loyal_months"),
            F.min("age").alias("silent_months"),
            count("*").alias("active_months"),
            F.sum("orders").alias("total_visitas"),
            money.total("spend").alias("gasto_total"),
            try_divide(var_samp("spend"), avg(F.abs("spend")) ** 2).alias("variation"),
        )
    )


def _estimate_monthly_spend(histories: DataFrame) -> tuple[Column, float]:
    """Return each customer's expected spend per active month and the pooled relative variance."""
    spend = greatest("gasto_total", lit(0.0))
    order_count = col("total_visitas")
    degrees_of_freedom = col("active_months") - 1
    avg_order_value, relative_variance = histories.agg(
        zeroifnull(try_divide(F.sum(spend), F.sum(order_count))),
        zeroifnull(
            try_divide(
                F.sum(degrees_of_freedom * col("variation")), F.sum(degrees_of_freedom)
            )
        ),
    ).first()
    smoothed_order_value = (spend + _PRIOR_ORDERS * avg_order_value) / (
        order_count + _PRIOR_ORDERS
    )
    return smoothed_order_value * order_count / col("active_months"), relative_variance


def _forecast_visits(histories: DataFrame, horizon: int, discount: float) -> DataFrame:
    """Return the probability of being active and the moments of future visits per pattern."""
    patterns = materialize(
        _compute_likelihoods(histories.groupBy(*_PATTERN_COLUMNS).count())
    )
    weights = _fit_mixture_weights(patterns)
    marginal_likelihood = _weighted_sum("likelihood", weights)
    moments = (
        (
            _weighted_sum("stayed", weights * active_forecast) / marginal_likelihood
        ).alias(name)
        for name, active_forecast in zip(
            _FORECAST_COLUMNS, _forecast_if_active(horizon, discount).T
        )
    )
    return patterns.select(*_PATTERN_COLUMNS, *moments)


def _compute_likelihoods(patterns: DataFrame) -> DataFrame:
    """Add each pattern's ``likelihood`` and its still-active term (``stayed``) per grid point.

    Both are scaled relative to the best grid point to avoid underflow on long histories.
    """
    repeat_months, active_span, inactive_months = map(col, _PATTERN_COLUMNS)

    def evaluate_grid_point(p_visit: Column, p_churn: Column) -> Column:
        p_idle_month = (1 - p_visit) * (1 - p_churn)
        active_likelihood = F.pow(p_idle_month, inactive_months)
        log_likelihood_to_last_visit = repeat_months * log(
            p_visit / (1 - p_visit)
        ) + active_span * log(p_idle_month)
        likelihood = active_likelihood + p_churn * (1 - active_likelihood) / (
            1 - p_idle_month
        )
        return struct(
            log_likelihood_to_last_visit.alias("log"),
            active_likelihood.alias("stayed"),
            likelihood.alias("any"),
        )

    def rescale(field: str) -> Column:
        return transform(
            "points", lambda point: exp(point["log"] - col("best")) * point[field]
        )

    return (
        patterns.withColumn(
            "points", zip_with(lit(_VISIT), lit(_LEAVE), evaluate_grid_point)
        )
        .withColumn("best", array_max("points.log"))
        .withColumns({"stayed": rescale("stayed"), "likelihood": rescale("any")})
        .drop("points", "best")
    )


def _fit_mixture_weights(patterns: DataFrame) -> np.ndarray:
    """Fit the grid weights by expectation maximization, with momentum to speed up convergence."""
    weights = fitted = np.full(len(_VISIT), 1 / len(_VISIT))
    for step in range(_EM_ITERATIONS):
        per_point = (
            patterns.withColumn(
                "scale", col("count") / _weighted_sum("likelihood", weights)
            )
            .select("scale", posexplode("likelihood").alias("point", "likelihood"))
            .groupBy("point")
            .agg(F.sum(col("likelihood") * col("scale")))
        )
        update_factors = dict(per_point.collect())
        # Add a small pseudocount at every grid point so that no history has zero probability.
        expected_counts = (
            weights * [update_factors.get(point, 0) for point in range(len(weights))]
            + 1e-9
        )
        previous = fitted
        fitted = expected_counts / expected_counts.sum()
        weights = fitted * (fitted / previous) ** (step / (step + 3))
    return fitted


def _weighted_sum(array_column: str, weights: np.ndarray) -> Column:
    terms = zip_with(array_column, lit(weights), lambda value, weight: value * weight)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _forecast_if_active(horizon: int, discount: float) -> np.ndarray:
    """Compute an active customer's ``_FORECAST_COLUMNS`` per grid point by monthly recurrence."""
    p_retain = 1 - _LEAVE
    p_any_visit = visits = visits_squared = squared_discounts = np.zeros_like(p_retain)
    for _ in range(horizon):
        p_any_visit = p_retain * (_VISIT + (1 - _VISIT) * p_any_visit)
        visits_squared = (
            p_retain * discount**2 * (_VISIT + 2 * _VISIT * visits + visits_squared)
        )
        squared_discounts = p_retain * discount**2 * (_VISIT + squared_discounts)
        visits = p_retain * discount * (_VISIT + visits)
    return np.column_stack(
        [np.ones_like(p_retain), p_any_visit, visits, visits_squared, squared_discounts]
    )


def _estimate_spend_quantile(
    quantile: float, mean: Column, second_moment: Column
) -> Column:
    """Estimate a quantile of spend, modeled as 0 with no further visit and as gamma otherwise."""
    p_any_visit = col("any_visit")
    p_upper_tail = (1 - quantile) / p_any_visit
    # Tukey's approximation of the normal quantile, then Wilson-Hilferty for the gamma quantile.
    z_score = 4.91 * ((1 - p_upper_tail) ** 0.14 - p_upper_tail**0.14)
    cube_root_variance = (
        greatest(second_moment * p_any_visit / mean**2 - 1, lit(0.0)) / 9
    )
    cube_root = greatest(
        1 - cube_root_variance + z_score * sqrt(cube_root_variance), lit(0.0)
    )
    return when(
        (p_any_visit > 1 - quantile) & (mean > 0), mean / p_any_visit * cube_root**3
    ).otherwise(0.0)

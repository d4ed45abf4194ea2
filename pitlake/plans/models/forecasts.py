"""Daily revenue and parts demand forecasts, returned alongside actuals."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    dayofweek,
    explode,
    expr,
    floor,
    get,
    greatest,
    last_day,
    least,
    lit,
    nanvl,
    percentile,
    sequence,
    sqrt,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from pitlake.functions import money
from pitlake.functions.months import month_number, date_to_month_number
from pitlake.plans.models.learning import fit_linear_model
from pitlake.plans.revenue.trends import compute_daily_revenue_cents
from pitlake.plans.stock.balances import issues
from pitlake.sources.workspace import materialize, release

# Weight of each quarter relative to the following quarter.
_QUARTERLY_DECAY = 0.9
# A day this many interquartile ranges from its weekday's median gets half the weight.
_OUTLIER_RANGES = 2.5


def forecast_revenue(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forecast daily revenue as the product of a weekday factor, a month factor and a trend.

    Trains on all days before ``start_date``. Older days and outliers are downweighted so that a
    mistyped price or date does not distort the fit.
    """
    day, cents = col("data_entrada"), col("cents")
    daily_revenue = materialize(compute_daily_revenue_cents(orders))
    history = materialize(
        _build_weighted_daily_revenue(daily_revenue.where(day < start_date), start_date)
    )
    revenue = col("takings")
    weight = col("weight")
    (mean_revenue,) = history.agg(
        zeroifnull(try_divide(F.sum(revenue * weight), F.sum(weight)))
    ).first()
    features = [
        *(dayofweek(day) == weekday for weekday in range(1, 8)),
        *(F.month(day) == month for month in range(1, 13)),
        # Scaled to decades so the ridge penalty shrinks a trend estimated from a short history.
        datediff(day, lit(start_date)) / 3652.5,
    ]
    train_df = history.where(lit(mean_revenue > 0))
    predict = fit_linear_model(
        train_df, features, revenue / mean_revenue, "poisson", weight
    )
    release(history)
    day_offsets = orders.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    forecast_dates = day_offsets.select(
        date_add(lit(start_date), day_offsets.id.cast("int")).alias("data_entrada")
    )
    return predict(forecast_dates.join(daily_revenue, "data_entrada", "left")).select(
        day,
        money.cents_to_reais(cents).alias("receita_total"),
        (col("prediction") * mean_revenue / 100).alias("forecast"),
    )


def _build_weighted_daily_revenue(daily_revenue: DataFrame, cutoff: date) -> DataFrame:
    """Return the revenue (``takings``) and sample ``weight`` of each day before the cutoff.

    Months are weighted by how many of their days have revenue: a month with a single order gets
    almost no weight, and months with none are omitted. With one row per day, window sizes are
    bounded by the calendar.
    """
    day, month = col("data_entrada"), col("month")
    calendar = (
        daily_revenue.groupBy(trunc(day, "month").alias("month"))
        .agg(F.pow(count("*") / 31, 2).alias("activity"))
        .select(
            "activity", explode(sequence(month, last_day(month))).alias("data_entrada")
        )
        .where(day < cutoff)
    )
    quarters_ago = datediff(F.max(day).over(Window.partitionBy()), day) / 91.3
    # The square root roughly stabilizes the variance across low- and high-revenue weekdays.
    sqrt_revenue = sqrt("takings")
    weekday_window = Window.partitionBy(dayofweek(day))
    quartiles = percentile(
        sqrt_revenue, [0.25, 0.5, 0.75], ceil(col("weight") * 1e6)
    ).over(weekday_window)
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    bounded_iqr = greatest(q3 - q1, F.max(q3).over(Window.partitionBy()) / 10, lit(1.0))
    outlier_score = F.abs(sqrt_revenue - median) / (_OUTLIER_RANGES * bounded_iqr)
    return (
        calendar.join(daily_revenue, "data_entrada", "left")
        .withColumn("takings", greatest("cents", lit(0.0)))
        .withColumn("weight", col("activity") * F.pow(_QUARTERLY_DECAY, quarters_ago))
        .withColumn("quartiles", quartiles)
        .select(
            day,
            "takings",
            (col("weight") / (1 + F.pow(outlier_score, 8))).alias("weight"),
        )
        .where(nanvl("weight", lit(0.0)) > 0)
    )


def forecast_demand(movements: DataFrame, start_month: date) -> DataFrame:
    """Forecast the units issued per part in the three months starting at ``start_month``.

    Demand for most parts is too sparse to estimate a trend or seasonality, so the forecast is
    top-down: total demand is allocated by each part's recency-weighted share of past demand.
    """
    months_ago = date_to_month_number(start_month) - month_number()
    age, units = col("age"), col("units")
    quarterly_demand = materialize(
        issues(movements)
        .groupBy("peca_id", ceil(months_ago / 3).alias("age"))
        .agg(F.sum("quantidade").alias("units"), count("*").alias("issues"))
    )
    totals = dict(
        quarterly_demand.where(age > 0).groupBy(age).agg(F.sum(units)).collect()
    )

    def sum_past_quarters(amount: Column) -> Column:
        return F.sum(when(age > 0, amount))

    # Assume a fast-moving part was new when first issued; a slow-moving one was probably
    # available long before.
    quarters_available = F.max(age) + floor(12 / sum_past_quarters(col("issues")))
    weighted_units = sum_past_quarters(units * F.pow(_QUARTERLY_DECAY, age))
    share = zeroifnull(
        try_divide(weighted_units, _compute_weighted_demand(totals, quarters_available))
    )
    return (
        quarterly_demand.groupBy("peca_id")
        .agg(
            F.sum(when(age == 1, units).otherwise(0)).alias("previous_units"),
            F.sum(when(age == 0, units).otherwise(0)).alias("actual_units"),
            when(F.max(age) > 0, share * _forecast_total_demand(totals)).alias(
                "forecast_units"
            ),
        )
        .dropna(subset="forecast_units")
    )


def _compute_weighted_demand(totals: dict[int, int], num_quarters: Column) -> Column:
    """Return the recency-weighted demand for all parts over the last ``num_quarters``."""
    max_age = max(totals, default=0)
    weighted_totals = (
        totals.get(age, 0) * _QUARTERLY_DECAY**age for age in range(max_age + 1)
    )
    running_totals = expr(
        f"array({', '.join(f'{total!r}D' for total in accumulate(weighted_totals))})"
    )
    return get(running_totals, least(num_quarters, lit(max_age)).cast("int"))


def _forecast_total_demand(totals: dict[int, int]) -> float:
    """Forecast next quarter's demand as trailing-year demand times its past seasonal ratio."""

    def get_trailing_year(age: int) -> list[int]:
        return [totals.get(age + lag, 0) for lag in range(1, 5)]

    seasonal_lags = [
        age
        for age in range(4, max(totals, default=0), 4)
        if all(get_trailing_year(age))
    ]
    if not seasonal_lags:
        return sum(get_trailing_year(0)) / min(max(totals, default=1), 4)
    seasonal_demand = sum(totals.get(age, 0) for age in seasonal_lags)
    return (
        sum(get_trailing_year(0))
        * seasonal_demand
        / sum(sum(get_trailing_year(age)) for age in seasonal_lags)
    )

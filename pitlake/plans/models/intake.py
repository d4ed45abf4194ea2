"""Models that predict an order's duration and cancellation risk at vehicle intake."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
    year,
    zeroifnull,
)

from pitlake.functions.status import (
    CANCELLED,
    COMPLETED,
    WAITING_FOR_PART,
    is_completed,
    is_open,
)
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.models.learning import fit_linear_model, with_group_effect
from pitlake.sources.workspace import materialize

# A labor price that differs from the service's typical price by this factor is treated as a typo.
_PLAUSIBLE_PRICE_FACTOR = 4
# Minimum scale of the duration distribution, in case a small training set has no variance.
_MIN_SCALE = 0.05


def predict_turnaround(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict turnaround in whole days from the cutoff on, training on orders finished earlier."""
    finished_before_cutoff = col("data_saida") < cutoff
    opened_since_cutoff = col("data_entrada") >= cutoff
    inputs = _select_model_inputs(
        orders.where(is_completed()),
        known=finished_before_cutoff,
        wanted=opened_since_cutoff,
    )
    predictions = _predict_durations(inputs, customers).where("NOT known")
    return predictions.select("ordem_id", "dias_servico", "predicted_days")


def score_cancellation(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Score cancellation risk for settled orders from the cutoff on, training on earlier ones."""
    before_cutoff = col("data_entrada") < cutoff
    inputs = _select_model_inputs(
        orders.where(_is_settled()), known=before_cutoff, wanted=~before_cutoff
    )
    return _predict_cancellation_risk(inputs, customers).select(
        "ordem_id", "cancelled", "probability"
    )


def predict_open_order_outcomes(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Predict duration and cancellation risk for open orders, training on all settled orders.

    ``predicted_days`` is the median of a log-logistic duration, conditional on the order still
    being open after the elapsed days. An order waiting for a part is assumed to still need the
    full repair time. ``remaining_days`` is the predicted duration left after ``as_of``.
    """
    orders = materialize_if_expensive(orders)
    customers = materialize_if_expensive(customers.select("cliente_id", "ano_veiculo"))
    durations = _predict_durations(
        _select_model_inputs(orders, known=is_completed(), wanted=is_open()), customers
    )
    risks = _predict_cancellation_risk(
        _select_model_inputs(orders, known=_is_settled(), wanted=is_open()), customers
    )
    (residual_stddev,) = durations.agg(
        stddev_pop(col("log_days") - col("prediction"))
    ).first()
    scale = max((residual_stddev or 0) * math.sqrt(3) / math.pi, _MIN_SCALE)

    elapsed = col("elapsed_days")
    median = exp("prediction")
    conditional_median = F.round(
        median * F.pow(1 + 2 * F.pow(elapsed / median, 1 / scale), scale) - 1
    )
    min_remaining_days = when(
        col("status") == WAITING_FOR_PART, col("predicted_days")
    ).otherwise(0)
    return (
        durations.where("NOT known")
        .withColumn(
            "elapsed_days", greatest(datediff(lit(as_of), "data_entrada"), lit(0))
        )
        .withColumn(
            "predicted_days", greatest(conditional_median, elapsed + min_remaining_days)
        )
        .select(
            "ordem_id", "servico", "status", "data_entrada", elapsed, "predicted_days"
        )
        .withColumn("remaining_days", col("predicted_days") - elapsed)
        .join(
            risks.selectExpr("ordem_id", "probability AS cancellation_probability"),
            "ordem_id",
        )
    )


def _is_settled() -> Column:
    return col("status").isin(COMPLETED, CANCELLED)


def _select_model_inputs(orders: DataFrame, known: Column, wanted: Column) -> DataFrame:
    """Select the training orders, flagged as ``known``, and the orders to score (``wanted``)."""
    return orders.where(known | wanted).withColumn("known", known)


def _predict_durations(inputs: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on the ``known`` rows and return ``predicted_days`` for all rows.

    The model is fitted on log days, where service, mechanic and part effects are additive and rare
    months-long repairs have little influence. It therefore estimates the median, not the mean.
    """
    log_days = col("log_days")
    service_effect = col("service")
    mechanic_effect = col("mechanic")
    known_log_days = when(col("known"), log1p("dias_servico")).alias("log_days")
    df = _with_vehicle_year(
        inputs, customers, "mecanico", "status", "dias_servico", known_log_days
    )
    mean_log_days = df.agg(zeroifnull(avg(log_days))).first()[0]
    df = with_group_effect(df, "servico", log_days - mean_log_days, "service")
    df = materialize(
        with_group_effect(
            df, "mecanico", log_days - mean_log_days - service_effect, "mechanic"
        )
    )
    has_part = col("has_spare").cast("int")
    features = [
        service_effect,
        mechanic_effect,
        service_effect * mechanic_effect,
        service_effect * has_part,
        *_build_common_features(),
    ]
    predict = fit_linear_model(df.where("known"), features, log_days, "gaussian")
    predicted_days = greatest(F.round(expm1("prediction")), lit(0.0))
    return predict(df).withColumn("predicted_days", predicted_days)


def _predict_cancellation_risk(inputs: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on the ``known`` rows and return the cancellation ``probability`` of the rest.

    The main features are the quote amount and its markup over the service's typical price.
    """
    log_labor_price = log("valor_servico")
    cancelled = (col("status") == CANCELLED).alias("cancelled")
    df = _with_vehicle_year(inputs, customers, "valor_servico", "valor_peca", cancelled)
    service_prices = (
        df.where("known").groupBy("servico").agg(avg(log_labor_price).alias("usual"))
    )
    df = materialize(skew_aware_join(df, service_prices, ["servico"], "left"))
    mean_log_price = coalesce("usual", log_labor_price)
    is_plausible = F.abs(log_labor_price - mean_log_price) < math.log(
        _PLAUSIBLE_PRICE_FACTOR
    )
    markup = when(is_plausible, log_labor_price - mean_log_price).otherwise(0.0)
    quote = exp(mean_log_price + markup) / 2 + F.abs(zeroifnull("valor_peca")) / 2
    features = [mean_log_price, markup, log1p(quote), *_build_common_features()]
    predict = fit_linear_model(
        df.where("known"), features, col("cancelled"), "binomial"
    )
    return predict(df.where("NOT known")).withColumnRenamed("prediction", "probability")


def _with_vehicle_year(
    inputs: DataFrame, customers: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the common and extra columns, left join the vehicle year and materialize."""
    has_part = col("peca_utilizada").isNotNull().alias("has_spare")
    common_columns = [
        "ordem_id",
        "cliente_id",
        "servico",
        "data_entrada",
        "known",
        has_part,
    ]
    vehicles = customers.select("cliente_id", "ano_veiculo")
    joined = skew_aware_join(
        inputs.select(*common_columns, *extra_columns), vehicles, ["cliente_id"], "left"
    )
    return materialize(joined.drop("cliente_id"))


def _build_common_features() -> list[Column]:
    vehicle_age = year("data_entrada") - col("ano_veiculo")
    # Clip the age so that a mistyped intake year cannot dominate the other features.
    clipped_age = least(greatest(vehicle_age, lit(0)), lit(50))
    return [col("has_spare"), clipped_age, vehicle_age.isNull()]

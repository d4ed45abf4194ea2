"""Tests for the models on holdout data and on sparse training data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pitlake.functions.status import is_open
from pitlake.plans.cleaning import cleaned
from pitlake.plans.cleaning.cleaners import CUSTOMERS, MOVEMENTS, ORDERS
from pitlake.plans.models import forecasts, intake, lifetime_value, queries, retention
from pitlake.plans.models.queries import LAST_QUARTER, MID_YEAR, YEAR_END, YEAR_START
from pitlake.plans.models.recommendations import recommend_services
from pitlake.plans.workshop.queries import mechanic_adjusted_days
from tests.rows import clean, stock_movement, order
from tests.support import read_completed_orders, sort_rows


@pytest.fixture(scope="module")
def sample(processed) -> str:
    return processed("sf0.01")


def mean_absolute_error(predicted, actual) -> float:
    return np.abs(predicted - actual).mean()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.9), ("sf0.1", 0.65)])
def test_revenue_forecast_beats_prior_year_mean(spark, processed, scale, allowed):
    orders = read_completed_orders(processed(scale))
    last_year = orders[orders.data_entrada.between(date(2024, 7, 1), date(2025, 6, 30))]
    forecast_df = queries.revenue_forecast(spark, processed(scale)).toPandas()
    daily_revenue = orders.groupby("data_entrada").valor_total.sum()
    actual = daily_revenue.reindex(forecast_df.data_entrada, fill_value=0)
    assert sorted(forecast_df.data_entrada) == list(
        pd.date_range(MID_YEAR, YEAR_END).date
    )
    assert forecast_df.receita_total.tolist() == pytest.approx(actual.tolist())
    baseline = mean_absolute_error(
        last_year.valor_total.sum() / 365, forecast_df.receita_total
    )
    assert (
        mean_absolute_error(forecast_df.forecast, forecast_df.receita_total)
        <= allowed * baseline
    )


@pytest.mark.parametrize(
    "mistyped",
    [
        [order("price", data_entrada="2023-09-12", valor_servico="1000000")],
        [
            order(f"year{month}", data_entrada=f"2021-{month}-15")
            for month in range(1, 13)
        ],
    ],
    ids=["price", "years"],
)
def test_revenue_forecast_is_robust_to_data_entry_errors(spark, sample, mistyped):
    completed = read_completed_orders(sample)
    last_year = completed[
        completed.data_entrada.between(date(2024, 7, 1), date(2025, 6, 30))
    ]
    orders = cleaned.orders(spark, sample).unionByName(clean(spark, ORDERS, mistyped))
    forecast_df = forecasts.forecast_revenue(orders, MID_YEAR, YEAR_END).toPandas()
    baseline = mean_absolute_error(
        last_year.valor_total.sum() / 365, forecast_df.receita_total
    )
    assert (
        mean_absolute_error(forecast_df.forecast, forecast_df.receita_total)
        <= 0.75 * baseline
    )


def test_post_cutoff_demand_does_not_leak_into_forecast(spark, processed):
    movements = cleaned.movements(spark, processed("sf0.001"))

    def predict(df) -> dict:
        demand = forecasts.forecast_demand(df, LAST_QUARTER)
        return dict(demand.select("peca_id", "forecast_units").collect())

    expected = predict(movements)
    train_df = movements.where(col("data") < LAST_QUARTER)
    assert expected and predict(train_df) == pytest.approx(expected)


def test_demand_forecast_beats_previous_quarter_baseline(spark, sample):
    movements = pd.read_parquet(f"{sample}/estoque").dropna(subset="data")
    outbound = movements.query("quantidade_signed < 0")
    spares = (
        queries.spares_demand_forecast(spark, sample).toPandas().set_index("peca_id")
    )
    assert set(spares.index) == set(outbound[outbound.data < LAST_QUARTER].peca_id)
    for column, months in {
        "previous_units": [7, 8, 9],
        "actual_units": [10, 11, 12],
    }.items():
        units = (
            outbound[(outbound.ano == 2025) & outbound.mes.isin(months)]
            .groupby("peca_id")
            .quantidade
        )
        assert spares[column].eq(units.sum().reindex(spares.index, fill_value=0)).all()
    baseline = mean_absolute_error(spares.previous_units, spares.actual_units)
    assert (
        mean_absolute_error(spares.forecast_units, spares.actual_units)
        <= 0.92 * baseline
    )
    assert spares.forecast_units.sum() == pytest.approx(
        spares.actual_units.sum(), rel=0.15
    )


def test_new_part_forecast_is_not_lowered_by_periods_before_first_demand(spark):
    def make_outbound_movement(part_id: str, day: str, index: int) -> tuple:
        return stock_movement(
            f"{part_id}{day}{index}", peca_id=part_id, tipo="Saída", data=day
        )

    quarters = [f"{2023 + n // 4}-{1 + 3 * (n % 4)}" for n in range(11)]
    rows = [
        make_outbound_movement("old", quarter, k)
        for quarter in quarters
        for k in range(20)
    ]
    rows += [make_outbound_movement("new", "2025-8", k) for k in range(20)]
    demand = forecasts.forecast_demand(clean(spark, MOVEMENTS, rows), LAST_QUARTER)
    assert demand.where("peca_id = 'new'").first().forecast_units > 10


def test_segments_have_low_within_cluster_variance(spark, sample):
    customers = queries.customer_segments(spark, sample).toPandas()
    features = np.log1p(
        customers[["recency_days", "total_visitas", "gasto_total"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert distances[customers.index, customers.segment].sum() <= 0.3 * features.size


def test_overflowing_spend_gets_separate_segment(spark):
    prices = {"a": "1", "b": "1", "typo": "1e308"}
    rows = [
        order(customer_id, cliente_id=customer_id, valor_servico=price)
        for customer_id, price in prices.items()
    ]
    segmented = retention.segment_customers(clean(spark, ORDERS, rows)).collect()
    segments = {row.cliente_id: row.segment for row in segmented}
    assert segments["a"] == segments["b"] != segments["typo"]


def test_return_model_meets_auc_and_calibration_thresholds(spark, sample):
    orders = read_completed_orders(sample)
    scored = queries.customer_return_model(spark, sample).toPandas()
    holdout_ids = orders[orders.data_entrada.between(MID_YEAR, YEAR_END)].cliente_id
    train_ids = set(orders[orders.data_entrada < MID_YEAR].cliente_id)
    assert sorted(scored.cliente_id) == sorted(train_ids)
    assert scored.returned.equals(scored.cliente_id.isin(holdout_ids))
    assert area_under_roc(scored.probability, scored.returned) >= 0.82
    assert scored.probability.mean() == pytest.approx(scored.returned.mean(), abs=0.08)


def test_turnaround_model_beats_median_baseline(spark, sample):
    orders = read_completed_orders(sample)
    scored = queries.turnaround_model(spark, sample).toPandas()
    assert sorted(scored.ordem_id) == sorted(
        orders[orders.data_entrada >= YEAR_START].ordem_id
    )
    median = orders[orders.data_saida < YEAR_START].dias_servico.median()
    baseline = mean_absolute_error(median, scored.dias_servico)
    assert (
        mean_absolute_error(scored.predicted_days, scored.dias_servico)
        <= 0.75 * baseline
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, sample):
    scored = queries.cancellation_risk(spark, sample).toPandas()
    orders = pd.read_parquet(f"{sample}/ordens").query(
        "status in ['Concluído', 'Cancelado']"
    )
    assert sorted(scored.ordem_id) == sorted(
        orders[orders.data_entrada >= YEAR_START].ordem_id
    )
    assert scored.probability.between(0, 1).all()
    assert area_under_roc(scored.probability, scored.cancelled) >= 0.66
    assert scored.probability.mean() == pytest.approx(scored.cancelled.mean(), abs=0.03)


def test_open_order_predictions_are_accurate_on_holdout_outcomes(spark, sample):
    orders = cleaned.orders(spark, sample)
    is_holdout = col("data_entrada") >= YEAR_START
    reopened = orders.withColumns(
        {
            "status": when(is_holdout, "Em andamento").otherwise(col("status")),
            "dias_servico": when(is_holdout, 0).otherwise(col("dias_servico")),
        }
    )
    customers = cleaned.customers(spark, sample)
    scored = intake.predict_open_order_outcomes(
        reopened, customers, YEAR_START
    ).toPandas()
    assert len(scored) == reopened.where(is_open()).count()
    assert (scored.predicted_days == scored.elapsed_days + scored.remaining_days).all()
    is_stale = scored.elapsed_days > 30
    assert scored.remaining_days.min() >= 0 and is_stale.any()
    assert (
        scored.remaining_days[is_stale].min()
        > scored.remaining_days[~is_stale].median()
    )

    labelled = scored.drop(columns="status").merge(
        pd.read_parquet(f"{sample}/ordens"), on="ordem_id"
    )
    closed = labelled[labelled.status.isin(["Concluído", "Cancelado"])]
    assert (
        area_under_roc(closed.cancellation_probability, closed.status == "Cancelado")
        >= 0.66
    )
    completed = labelled[labelled.status == "Concluído"]
    baseline = mean_absolute_error(
        completed.dias_servico.median(), completed.dias_servico
    )
    assert (
        mean_absolute_error(completed.predicted_days, completed.dias_servico)
        <= 0.75 * baseline
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample):
    orders = read_completed_orders(sample).dropna(subset="servico")
    is_train = orders.data_entrada < YEAR_START
    train_pairs, holdout_pairs = (
        set(zip(split.cliente_id, split.servico))
        for split in (orders[is_train], orders[~is_train])
    )
    customer_counts = orders[is_train].groupby("servico").cliente_id.nunique()
    popular = sorted(
        customer_counts.index, key=lambda service: (-customer_counts[service], service)
    )
    baseline = {
        pair
        for customer_id in set(orders[is_train].cliente_id)
        for pair in [
            (customer_id, service)
            for service in popular
            if (customer_id, service) not in train_pairs
        ][:3]
    }
    recommended = queries.service_recommendations(spark, sample).collect()
    recommended_pairs = {(row.cliente_id, row.servico) for row in recommended}
    assert (
        len(recommended_pairs) == len(baseline) and not recommended_pairs & train_pairs
    )
    assert len(recommended_pairs & holdout_pairs) >= 1.08 * len(
        baseline & holdout_pairs
    )


def test_recommender_learns_preferences_when_all_services_are_rare(at_scale):
    """Each group of eight customers shares four services, and each customer has bought three."""
    rows = [
        order(
            f"{customer_id}-{service}",
            cliente_id=str(customer_id),
            servico=f"{customer_id // 8}-{service}",
        )
        for customer_id in range(3200)
        for service in range(4)
        if service != customer_id % 4
    ]
    top_ranked = recommend_services(clean(at_scale, ORDERS, rows), YEAR_START).where(
        "place = 1"
    )
    expected = {
        str(customer_id): f"{customer_id // 8}-{customer_id % 4}"
        for customer_id in range(3200)
    }
    assert dict(top_ranked.drop("place").collect()) == expected


def test_lifetime_value_uses_full_ten_year_history(spark):
    months = [f"{2016 + n // 12}-{1 + n % 12}" for n in range(120)]
    visits = {"regular": [*months[:60], months[113]], "rare": [months[0], months[113]]}
    visits |= {f"other{step}": months[::step] for step in range(1, 30)}
    rows = [
        order(customer_id + month, cliente_id=customer_id, data_entrada=month)
        for customer_id, visit_months in visits.items()
        for month in visit_months
    ]
    orders = clean(spark, ORDERS, rows)
    empty_customers = clean(spark, CUSTOMERS, [])
    ltv_df = lifetime_value.predict_lifetime_values(
        orders, empty_customers, date(2025, 6, 30)
    )
    ltv_by_customer = dict(ltv_df.select("cliente_id", "expected_value").collect())
    assert ltv_by_customer["regular"] > 5 * ltv_by_customer["rare"] > 0


def test_recommends_rare_services_when_popular_ones_are_already_purchased(spark):
    rows = [order(str(n), cliente_id="fleet", servico="AB"[n % 2]) for n in range(2500)]
    rows += [
        order(f"r{n}", cliente_id="other", servico=name) for n, name in enumerate("YZZ")
    ]
    assert sort_rows(recommend_services(clean(spark, ORDERS, rows), YEAR_START)) == [
        ("fleet", 1, "Z"),
        ("fleet", 2, "Y"),
        ("other", 1, "A"),
        ("other", 2, "B"),
    ]


def test_lifetime_value_predicts_holdout_year_spend(spark, sample):
    orders = cleaned.orders(spark, sample)
    customers = cleaned.customers(spark, sample)
    ltv_df = lifetime_value.predict_lifetime_values(
        orders, customers, date(2024, 12, 31), horizon_months=12, yearly_discount=0
    ).toPandas()
    spend = read_completed_orders(sample).pivot_table(
        "valor_total", "cliente_id", "ano", "sum", 0
    )
    last_year, actual = (
        spend[year][ltv_df.cliente_id].to_numpy() for year in (2024, 2025)
    )
    assert ltv_df.expected_value.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert mean_absolute_error(
        ltv_df.expected_value, actual
    ) <= 0.9 * mean_absolute_error(last_year, actual)
    assert (actual > ltv_df.value_high).mean() <= 0.13
    assert (actual < ltv_df.value_low).mean() <= 0.13
    assert area_under_roc(ltv_df.active_probability, pd.Series(actual > 0)) >= 0.85


@pytest.mark.parametrize(
    ("cutoff", "model"),
    [
        (
            MID_YEAR,
            lambda orders, _, cutoff: forecasts.forecast_revenue(
                orders, cutoff, YEAR_END
            ),
        ),
        (MID_YEAR, lambda orders, _, cutoff: retention.predict_returns(orders, cutoff)),
        (YEAR_START, lambda orders, _, cutoff: recommend_services(orders, cutoff)),
        (YEAR_START, intake.predict_turnaround),
        (YEAR_START, intake.score_cancellation),
    ],
    ids=["revenue", "returns", "recommendations", "turnaround", "cancellation"],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, processed, cutoff, model
):
    processed_dir = processed("sf0.001")
    orders = cleaned.orders(spark, processed_dir)
    is_holdout = col("data_entrada") >= cutoff
    should_cancel = (
        is_holdout & (col("status") == "Concluído") & (col("pagamento") == "Pix")
    )
    perturbed_orders = orders.withColumns(
        {
            "status": when(should_cancel, "Cancelado").otherwise(col("status")),
            "dias_servico": when(is_holdout, 99).otherwise(col("dias_servico")),
        }
    )

    def predict(df) -> dict:
        result = model(df, cleaned.customers(spark, processed_dir), cutoff).collect()
        return {(row[0], row.asDict().get("place")): row[-1] for row in result}

    original = predict(orders)
    perturbed = predict(perturbed_orders)
    assert perturbed and perturbed == pytest.approx(
        {key: original[key] for key in perturbed}
    )


def test_forecast_and_lifetime_values_are_robust_to_outlier_years(spark, sample):
    orders = cleaned.orders(spark, sample)
    customers = cleaned.customers(spark, sample)
    outliers = clean(
        spark, ORDERS, [order(year, data_entrada=year) for year in ("1924", "2205")]
    )

    def compute_totals(df) -> list[float]:
        forecast_df = forecasts.forecast_revenue(df, MID_YEAR, YEAR_END).agg(
            F.sum("forecast")
        )
        ltv_df = lifetime_value.predict_lifetime_values(df, customers, YEAR_END)
        return [*forecast_df.first(), *ltv_df.agg(F.sum("expected_value")).first()]

    assert compute_totals(orders.unionByName(outliers)) == pytest.approx(
        compute_totals(orders), rel=0.02
    )


def test_adjusted_days_match_dense_ridge_regression(spark, sample):
    orders = read_completed_orders(sample).dropna(subset=["mecanico", "servico"])
    mechanics = pd.get_dummies(orders.mecanico, dtype=float)
    design = np.hstack([mechanics, pd.get_dummies(orders.servico, dtype=float)])
    penalty = np.diag(10.0 * (np.arange(design.shape[1]) < mechanics.shape[1]))
    coefs = np.linalg.solve(design.T @ design + penalty, design.T @ orders.dias_servico)
    ratings = mechanic_adjusted_days(spark, sample).collect()
    actual = {row.mecanico: row.adjusted_days for row in ratings}
    assert actual == pytest.approx(
        dict(zip(mechanics, orders.dias_servico.mean() + coefs)), rel=1e-9
    )

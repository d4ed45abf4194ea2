"""Tests for results, dashboard cards and reports against small, hand-calculated examples."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from pitlake.plans.cleaning.cleaners import CUSTOMERS, MOVEMENTS, ORDERS, SPARES
from pitlake.plans.customers.loyalty import compute_rfm_scores
from pitlake.plans.dashboard import cards, headline
from pitlake.plans.dashboard.filters import Filters, get_filter_choices
from pitlake.plans.quality.spellings import find_spelling_variants
from pitlake.plans.results import reports
from pitlake.plans.revenue import prices, trends
from pitlake.plans.stock import balances, purchasing
from pitlake.plans.workshop.mechanics import benchmark_mechanics
from pitlake.plans.workshop.status_history import summarize_status_transitions
from pitlake.plans.workshop.workload import find_repeat_repairs
from pitlake.sources.tables import MESSAGE_SCHEMA
from pitlake.sources.workspace import materialize
from tests.rows import clean, customer, message, stock_movement, order, spare
from tests.support import sort_rows, collect_tuples

JANUARY = date(2024, 1, 10)
FEBRUARY = date(2024, 2, 10)
# Only the dashboard counts order 5 as completed. Customer X and spare X have no master record.
LEDGER = """
    1,A,Ana,Freio,100,P1,0,2024-01-10,2024-01-11,Concluído,Pix
    2,B,Bia,Freio,60,P2,40,2024-01-10,2024-01-12,Concluído,Dinheiro
    3,X,,Motor,30.005,X,10,2024-02-10,2024-02-10,Concluído,
    4,X,,Motor,60,X,,2024-02-10,2024-02-11,Concluído,Pix
    5,B,Bia,Motor,5,,2.5,2024-02-10,2024-02-10,CONCLUIDO,Dinheiro
    6,A,Ana,Freio,900,P1,7,2024-02-10,2024-02-10,Cancelado,Pix
"""


@pytest.fixture(scope="module")
def orders(spark):
    return materialize(
        clean(spark, ORDERS, [line.split(",") for line in LEDGER.split()])
    )


def test_top_mechanics_breaks_ties_by_name(orders):
    assert collect_tuples(reports.top_mechanics(orders, places=2)) == [
        (None, 2, 100.01, 50.01, 0.5),
        ("Ana", 1, 100.0, 100.0, 1.0),
    ]
    assert collect_tuples(cards.top_mechanics(orders, places=1)) == [
        ("Bia", 2, 107.5, 53.75)
    ]


def test_null_payment_method_is_grouped_separately(orders):
    assert sort_rows(reports.payment_methods(orders)) == [
        (None, 1, 40.01, 40.01),
        ("Dinheiro", 1, 100.0, 100.0),
        ("Pix", 2, 160.0, 80.0),
    ]
    expected = [("Dinheiro", 2, 107.5), ("Pix", 2, 160.0), (None, 1, 40.01)]
    assert collect_tuples(cards.payment_methods(orders)) == expected


def test_report_drops_unregistered_customers_before_limit_but_card_keeps_them(
    spark, orders
):
    customers_df = clean(spark, CUSTOMERS, [customer("A"), customer("B")])
    assert collect_tuples(
        reports.recurring_customers(orders, customers_df, places=1)
    ) == [
        ("A", 1, 100.0, 100.0, JANUARY, JANUARY, "ANA", "Vila", "QA", "Make", "Model")
    ]
    assert collect_tuples(cards.top_customers(orders, places=2)) == [
        ("B", 2, 107.5, JANUARY, FEBRUARY),
        ("X", 2, 100.01, FEBRUARY, FEBRUARY),
    ]


def test_spares_report_includes_all_statuses_and_card_includes_unknown_spares(
    spark, orders
):
    spares_df = clean(spark, SPARES, [spare("P1"), spare("P2")])
    assert collect_tuples(reports.most_used_spares(orders, spares_df)) == [
        ("P1", 2, 7.0, "P1", "Anel", "Freio", 10.0, 20.0, 100.0),
        ("P2", 1, 40.0, "P2", "Anel", "Freio", 10.0, 20.0, 100.0),
    ]
    assert collect_tuples(cards.top_spares(orders)) == [
        ("X", 2, 10.0),
        ("P2", 1, 40.0),
        ("P1", 1, 0.0),
    ]


def test_cards_aggregate_revenue_by_month_and_service(orders):
    expected_months = [(2024, 1, 200.0, 2, 100.0), (2024, 2, 107.51, 3, 35.84)]
    assert collect_tuples(cards.monthly_revenue(orders)) == expected_months
    assert collect_tuples(cards.monthly_mix(orders)) == [
        (2024, 1, 160.0, 40.0),
        (2024, 2, 95.01, 12.5),
    ]
    expected_services = [("Freio", 2, 200.0, 100.0), ("Motor", 3, 107.51, 35.84)]
    assert collect_tuples(cards.top_services(orders)) == expected_services


def test_filters_support_combined_conditions_and_empty_results(orders):
    named_filters = {
        "day": Filters(FEBRUARY, FEBRUARY),
        "both": Filters(until=JANUARY, mechanic="Ana"),
        "cancelled": Filters(status="Cancelado"),
        "nobody": Filters(mechanic="ana"),
    }
    assert collect_tuples(headline.compare_filters(orders, named_filters)) == [
        ("day", 3, 75.0, 107.51, 35.84),
        ("both", 1, 100.0, 100.0, 100.0),
        ("cancelled", 0, 0.0, None, None),
        ("nobody", 0, None, None, None),
    ]
    assert sort_rows(get_filter_choices(orders).drop("filter")) == [
        ("Ana", 2, JANUARY, FEBRUARY),
        ("Bia", 2, JANUARY, FEBRUARY),
        ("CONCLUIDO", 1, FEBRUARY, FEBRUARY),
        ("Cancelado", 1, FEBRUARY, FEBRUARY),
        ("Concluído", 4, JANUARY, FEBRUARY),
    ]


def test_tied_customers_get_equal_rfm_scores(orders):
    assert sort_rows(compute_rfm_scores(orders)) == [
        ("A", 31, 1, 100.0, 1, 1, 1),
        ("B", 31, 1, 100.0, 1, 1, 1),
        ("X", 0, 2, 100.01, 4, 4, 4),
    ]


def test_repeat_repair_starts_one_to_thirty_days_after_exit_date(spark):
    day_offsets = {"first": 0, "same day": 0, "b": 30, "a": 30, "too late": 61}
    rows = [
        order(key, data_entrada=str(JANUARY + timedelta(days)))
        for key, days in day_offsets.items()
    ]
    rows += [order("other service", servico="Motor", data_entrada="2024-01-11")]
    result_df = find_repeat_repairs(clean(spark, ORDERS, rows)).select(
        "ordem_id", "comeback_id", "days_between"
    )
    assert sort_rows(result_df) == [("first", "a", 30), ("same day", "a", 30)]


def test_anomaly_baseline_uses_same_weekday_of_previous_eight_weeks(spark):
    daily_revenue = {7 * week: 90 + 20 * (week % 2) for week in range(8)} | {
        56: 133,
        63: 100,
    }
    daily_revenue |= {7 * week + 1: 50 for week in range(8)}
    rows = [
        order(
            str(day),
            data_entrada=str(JANUARY + timedelta(day)),
            valor_servico=str(amount),
        )
        for day, amount in daily_revenue.items()
    ]
    results = sorted(trends.detect_anomalies(clean(spark, ORDERS, rows)).collect())
    assert [row.anomaly for row in results] == ["high", "low", *["none"] * 6]
    assert results[0][1:4] == pytest.approx((133, 100, (800 / 7) ** 0.5))


def test_price_at_exact_3x_threshold_is_not_an_outlier(spark):
    amounts = ["0.09", "0.1", *["0.3"] * 8, "0.9", "0.91"]
    rows = [order(str(i), valor_servico=amount) for i, amount in enumerate(amounts)]
    result_df = prices.find_price_outliers(clean(spark, ORDERS, rows)).drop(
        "servico", "ano"
    )
    assert sort_rows(result_df) == [
        ("0", 0.09, 0.3, 0.3, "low"),
        ("11", 0.91, 0.3, 0.3, "high"),
    ]


def test_unparseable_charge_is_not_counted_as_loss(spark):
    charges = ["1375,43", None, "741.01", "741.005", "700.10", "0"]
    rows = [order(str(i), valor_peca=charge) for i, charge in enumerate(charges)]
    spares_df = clean(
        spark, SPARES, [spare("P1", preco_custo="741.01", preco_venda="900")]
    )
    result_df = prices.summarize_undercharged_spares(
        clean(spark, ORDERS, rows), spares_df
    )
    assert collect_tuples(result_df) == [("Bia", 2024, 6, 2, 3, 781.93)]


def test_abc_class_uses_cumulative_share_of_preceding_ranks(spark):
    revenues = {"a": "80", "b": "15", "d": "2.5", "c": "2.5", "refunded": "-3"}
    rows = [
        order(key, peca_utilizada=key, valor_peca=amount)
        for key, amount in revenues.items()
    ]
    assert sort_rows(purchasing.assign_abc_classes(clean(spark, ORDERS, rows))) == [
        ("a", 80.0, 1, 0.8, "A"),
        ("b", 15.0, 2, 0.95, "B"),
        ("c", 2.5, 3, 0.975, "C"),
        ("d", 2.5, 4, 1.0, "C"),
    ]


def test_valuation_carries_forward_and_spares_without_recent_outflow_are_dead_stock(
    spark,
):
    spares_df = clean(
        spark, SPARES, [spare("P1"), spare("P2", categoria=None), spare("P3")]
    )
    rows = [
        stock_movement("1", quantidade="5"),
        stock_movement("2", tipo="Saída", quantidade="7", data="2024-03-31"),
        stock_movement("3", peca_id="P2", quantidade="3", data="2024-02-01"),
        stock_movement("4", peca_id="P2", tipo="Saída", data="2024-03-01"),
        stock_movement("5", quantidade="99", data=None),
    ]
    movements_df = clean(spark, MOVEMENTS, rows)
    assert sort_rows(
        balances.compute_monthly_valuation(spares_df, movements_df).drop("ano")
    ) == [
        (None, 1, 0, 0, 0.0),
        (None, 2, 1, 3, 30.0),
        (None, 3, 1, 2, 20.0),
        ("Freio", 1, 1, 5, 50.0),
        ("Freio", 2, 1, 5, 50.0),
        ("Freio", 3, 0, 0, 0.0),
    ]
    dead_stock_df = purchasing.find_dead_stock(spares_df, movements_df, idle_days=30)
    result_df = dead_stock_df.select("peca_id", "stock_value", "idle_days")
    assert sort_rows(result_df) == [("P2", 50.0, 30), ("P3", 50.0, None)]


def test_most_frequent_spelling_is_canonical(spark):
    spellings = [
        "Cartão débito",
        "Cartão débito",
        "CARTAO  DEBITO",
        "Pix",
        "PIX",
        "Dinheiro",
        None,
    ]
    orders_df = clean(
        spark,
        ORDERS,
        [order(str(i), pagamento=text) for i, text in enumerate(spellings)],
    )
    assert sort_rows(find_spelling_variants(orders_df, ["pagamento"])) == [
        ("pagamento", "CARTAO  DEBITO", 1, "Cartão débito", 2),
        ("pagamento", "Pix", 1, "PIX", 1),
    ]


def test_status_duration_starts_at_first_message_with_that_status(spark):
    message_args = [(1, 0, "1"), (2, 4, "1"), (3, 1, "2")]
    in_progress = [message(*args, status="Em andamento") for args in message_args]
    messages = [message(4, 10, "1"), message(5, 3.5, "2"), *in_progress, *in_progress]
    transitions_df = summarize_status_transitions(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    )
    assert collect_tuples(transitions_df) == [
        ("Em andamento", "Concluído", 2, 6.25, 10.0)
    ]


def test_extreme_amount_does_not_affect_aggregates_that_exclude_it(spark):
    rows = [
        order("1", mecanico="Ana", valor_servico="1e18"),
        order("2", valor_servico="100.01", data_entrada="2024-02-10"),
        order(
            "3",
            mecanico=None,
            valor_peca="-1e18",
            valor_servico="1",
            data_entrada="2024-03-10",
        ),
        order(
            "4",
            mecanico="Ana",
            servico="Motor",
            valor_servico="1e40",
            data_entrada="2025",
        ),
        order("5", servico="Motor", valor_servico="7.77", data_entrada="2025"),
    ]
    orders_df = materialize(clean(spark, ORDERS, rows))
    peers_df = (
        benchmark_mechanics(orders_df)
        .orderBy("servico", "mecanico")
        .select("peer_ticket")
    )
    assert [ticket for (ticket,) in collect_tuples(peers_df)] == [
        100.01,
        1e18,
        7.77,
        pytest.approx(1e40),
    ]
    assert (
        trends.compute_monthly_growth(orders_df).where("mes = 3").first().year_to_date
        == 100.01
    )

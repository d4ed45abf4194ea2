"""Tests for report algorithms, using examples small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from pitlake.plans.cleaning.cleaners import CUSTOMERS, MOVEMENTS, ORDERS
from pitlake.plans.customers import identity, loyalty
from pitlake.plans.quality.lateness import compute_daily_lateness
from pitlake.plans.revenue.trends import compute_yearly_bridge
from pitlake.plans.stock.balances import find_stockout_periods
from pitlake.plans.stock.fifo import compute_fifo_aging
from pitlake.plans.workshop.workload import compute_peak_load
from pitlake.sources.tables import MESSAGE_SCHEMA
from tests.rows import clean, customer, message, stock_movement, order
from tests.support import assert_same_rows, sort_rows, collect_tuples


def january(day: int) -> date:
    return date(2024, 1, day)


def test_revenue_bridge_reconciles_prior_year_to_current_year(spark):
    sales = [
        (2023, "Freio", 100),
        (2024, "Freio", 110),
        (2024, "Freio", 130),
        (2023, "Motor", 70),
    ]
    sales += [(2024, None, 5), (2021, "Freio", 1)]
    rows = [
        order(
            str(index),
            data_entrada=f"{year}-06-01",
            servico=service,
            valor_servico=str(price),
        )
        for index, (year, service, price) in enumerate(sales)
    ]
    assert sort_rows(compute_yearly_bridge(clean(spark, ORDERS, rows))) == [
        (None, 2024, 0.0, 5.0, 0.0, 5.0),
        ("Freio", 2024, 100.0, 100.0, 40.0, 240.0),
        ("Motor", 2024, 70.0, -70.0, 0.0, 0.0),
    ]


def test_return_curve_right_censors_recent_visits(spark):
    visits = [("A", 1), ("A", 1), ("A", 8), ("B", 1), ("B", 22)]
    rows = [
        order(str(index), cliente_id=customer_id, data_entrada=str(january(day)))
        for index, (customer_id, day) in enumerate(visits)
    ]
    curve = sort_rows(
        loyalty.compute_return_curve(clean(spark, ORDERS, rows)).drop("ano")
    )
    assert_same_rows(
        curve, [(0, 4, 0, 0.0), (1, 3, 1, 1 / 3), (2, 2, 0, 1 / 3), (3, 1, 1, 1.0)]
    )


def test_ranking_aggregates_orders_by_resolved_identity(spark):
    customers = [
        customer("A", telefone="1-2"),
        customer("B", telefone="12"),
        customer("C"),
    ]
    rows = [
        order(str(index), cliente_id=customer_id)
        for index, customer_id in enumerate("AABBCCCXXXXX")
    ]
    identities = identity.resolve_identities(clean(spark, CUSTOMERS, customers))
    assert collect_tuples(
        identity.rank_recurring_people(clean(spark, ORDERS, rows), identities)
    ) == [
        ("A", 2, 4, 400.0, january(10), january(10)),
        ("C", 1, 3, 300.0, january(10), january(10)),
    ]


def test_fifo_consumes_oldest_units_and_fills_shortfall_from_later_receipts(spark):
    transactions = [
        ("Entrada", 5, 1),
        ("Saída", 7, 3),
        ("Entrada", 4, 6),
        ("Saída", 1, 9),
    ]
    rows = [
        stock_movement(
            str(index),
            tipo=movement_type,
            quantidade=str(units),
            data=str(january(day)),
        )
        for index, (movement_type, units, day) in enumerate(transactions)
    ]
    movements = clean(spark, MOVEMENTS, rows)
    assert sort_rows(compute_fifo_aging(movements)) == [
        ("0", "P1", january(1), 5, 0, january(3), 2),
        ("2", "P1", january(6), 4, 1, None, 3),
    ]
    assert collect_tuples(find_stockout_periods(movements)) == [
        ("P1", january(3), january(6), 3, -2)
    ]


def test_peak_load_counts_vehicle_on_its_exit_date(spark):
    rows = [
        order(
            str(entry_day),
            data_entrada=str(january(entry_day)),
            data_saida=str(january(exit_day)),
        )
        for entry_day, exit_day in [(1, 3), (3, 4), (10, 10)]
    ]
    assert collect_tuples(compute_peak_load(clean(spark, ORDERS, rows))) == [
        ("Bia", 3, 2, january(3), 5)
    ]


def test_lateness_is_measured_against_max_event_time_already_received(at_scale):
    rows = [
        message(1, 1, "a"),
        message(2, 30, "b"),
        message(3, 2.5, None),
        message(3, 2.5, None),
    ]
    assert sort_rows(
        compute_daily_lateness(at_scale.createDataFrame(rows, MESSAGE_SCHEMA))
    ) == [
        (date(2026, 1, 1), 2, 1, 1, 0, 27.5),
        (date(2026, 1, 2), 1, 0, 0, 0, 0.0),
    ]

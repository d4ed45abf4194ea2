"""Tests for dashboard filters and for computing KPIs from the cube instead of the orders."""

from __future__ import annotations

from datetime import date

import pytest

from pitlake.plans.cleaning import cleaned
from pitlake.plans.dashboard import cards, headline
from pitlake.plans.dashboard.filters import NO_FILTERS, Filters
from pitlake.plans.dashboard.queries import FEATURED_MECHANIC, dashboard_cube
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def cube(spark, processed):
    return dashboard_cube(spark, processed("sf0.001"))


@pytest.mark.parametrize(
    "filters",
    [
        NO_FILTERS,
        Filters(since=date(2023, 11, 1), until=date(2024, 2, 29)),
        Filters(
            until=date(2024, 12, 31), mechanic=FEATURED_MECHANIC, status="Concluído"
        ),
        Filters(status="Cancelado"),
        Filters(mechanic="nobody"),
    ],
)
def test_cube_kpis_match_order_kpis(spark, processed, cube, filters):
    orders_df = cleaned.orders(spark, processed("sf0.001"))
    assert collect_tuples(
        headline.compute_kpis_from_cube(cube, filters)
    ) == collect_tuples(cards.kpis(orders_df, filters))


@pytest.mark.parametrize(
    "period", [(date(2024, 2, 2), None), (None, date(2024, 2, 28))]
)
def test_cube_rejects_partial_month_filters(cube, period):
    with pytest.raises(ValueError, match="whole months"):
        headline.compute_kpis_from_cube(cube, Filters(*period))

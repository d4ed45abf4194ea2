"""Tests comparing sketch estimates with exact results, at a scale that forces approximation."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from pitlake.plans.sketches import audiences, distributions, queries
from tests.support import read_completed_orders, collect_tuples


@pytest.fixture(scope="module")
def sample(processed) -> str:
    return processed("sf0.1")


def test_active_customer_estimates_are_within_five_percent(spark, sample):
    orders = read_completed_orders(sample)
    month = orders.data_entrada.astype(str).str[:7]
    periods = pd.concat(
        orders.assign(period=period) for period in (month, month.str[:4], "all")
    )
    exact = periods.groupby(["servico", "period"]).cliente_id.agg(["size", "nunique"])
    estimates = queries.approx_active_customers(spark, sample).toPandas()
    joined_df = estimates.join(exact, on=["servico", "period"], how="outer")
    assert joined_df.total_ordens.eq(joined_df["size"]).all()
    assert (
        (joined_df.customers - joined_df["nunique"]).abs()
        <= np.maximum(0.05 * joined_df["nunique"], 2)
    ).all()


def test_quarter_overlap_errors_are_within_five_percent_of_union_size(spark, sample):
    orders = read_completed_orders(sample)
    quarter = orders.data_entrada.map(
        lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
    )
    customer_sets = orders.groupby(quarter).cliente_id.agg(set)
    estimates = sorted(
        collect_tuples(queries.approx_returning_customers(spark, sample))
    )
    assert [row[:2] for row in estimates] == list(combinations(customer_sets.index, 2))
    for first, second, *estimate in estimates:
        union_size = len(customer_sets[first] | customer_sets[second])
        overlap_size = len(customer_sets[first] & customer_sets[second])
        assert estimate == pytest.approx(
            [union_size, overlap_size], abs=0.05 * union_size
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    groups = (
        read_completed_orders(sample)
        .fillna({"servico": "none"})
        .groupby(["servico", "ano"])
    )
    estimates = collect_tuples(queries.approx_ticket_quantiles(spark, sample))
    assert len(estimates) == groups.ngroups
    quantile_specs = [
        *(("valor_total", level) for level in (0.5, 0.9, 0.99)),
        ("dias_servico", 0.9),
    ]
    for service, year, count, *quantiles in estimates:
        group = groups.get_group(("none" if service is None else service, year))
        assert count == len(group)
        for (column, level), value in zip(quantile_specs, quantiles):
            assert value in group[column].to_numpy()
            lower_rank = (group[column] < value).mean()
            upper_rank = (group[column] <= value).mean()
            assert lower_rank - 0.005 <= level <= upper_rank + 0.005


def test_frequent_spares_are_all_found(spark, sample):
    usage_counts = (
        pd.read_parquet(f"{sample}/ordens").groupby(["ano", "peca_utilizada"]).size()
    )
    shares = usage_counts / usage_counts.groupby("ano").transform("sum")
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_frequent_spares(spark, sample))
    }
    assert (
        set(shares[shares >= 0.005].index)
        <= estimates.keys()
        <= set(shares[shares >= 0.004].index)
    )
    for (year, part), (estimate, year_total) in estimates.items():
        assert year_total == usage_counts[year].sum()
        assert abs(estimate - usage_counts[year, part]) <= 0.001 * year_total


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    n = col("id")
    orders = spark.range(1_000_000).select(
        (n % 400_000).cast("string").alias("cliente_id"),
        when(n % 200 == 0, "frequent")
        .otherwise(n.cast("string"))
        .alias("peca_utilizada"),
        when(n < 250_000, date(2024, 2, 1))
        .otherwise(date(2024, 12, 31))
        .alias("data_entrada"),
        lit(2024).alias("ano"),
        lit("Concluído").alias("status"),
    )
    assert collect_tuples(distributions.estimate_frequent_spares(orders)) == [
        (2024, "frequent", pytest.approx(5000, abs=500), 1_000_000)
    ]
    (pair,) = collect_tuples(
        audiences.estimate_returning_customers(
            audiences.build_quarterly_sketches(orders)
        )
    )
    assert pair[:2] == (date(2024, 1, 1), date(2024, 10, 1))
    assert pair[2:] == pytest.approx((400_000, 250_000), abs=20_000)

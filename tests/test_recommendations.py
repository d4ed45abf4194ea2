"""Tests comparing blockwise recommendation scoring with brute-force scoring of all pairs."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.plans.models import recommendations
from tests.rows import clean, order
from tests.support import sort_rows, measure_shuffle_bytes

CUTOFF = date(2025, 1, 1)


def test_small_blocks_and_tiles_match_brute_force_top_scores(at_scale, monkeypatch):
    monkeypatch.setattr(recommendations, "_HOLDINGS_PER_BLOCK", 4)
    monkeypatch.setattr(recommendations, "_AFFINITIES_PER_TILE", 150)
    monkeypatch.setattr(recommendations, "_PRODUCTS_AT_ONCE", 20)
    rng, counts = random.Random(5), np.zeros((60, 40), int)
    counts[0, :20] = 1
    for customer_id in range(1, 50):
        np.add.at(counts[customer_id], rng.choices(range(28), k=rng.randint(1, 7)), 1)
    for customer_id in range(50, 60):
        counts[customer_id, customer_id - 21 : customer_id - 20 + customer_id % 2] = 1
    counts = counts[:, counts.any(0)]
    rows = [
        order(
            f"{customer_id}-{service}-{n}",
            cliente_id=f"{customer_id:02}",
            servico=f"{service:02}",
        )
        for (customer_id, service), count in np.ndenumerate(counts)
        for n in range(count)
    ]
    order_counts = counts.sum(1, keepdims=True)
    service_share = counts.sum(0) / counts.sum()
    affinity = np.log1p((counts / order_counts).T @ (counts / service_share) / 20)
    scores = np.where(
        counts,
        -np.inf,
        np.log(service_share) + counts / np.sqrt(order_counts) @ affinity,
    )

    recommended = sort_rows(
        recommendations.recommend_services(clean(at_scale, ORDERS, rows), CUTOFF)
    )
    assert (
        len({(customer_id, service) for customer_id, _, service in recommended}) == 180
    )
    assert [
        scores[int(customer_id), int(service)]
        for customer_id, _, service in recommended
    ] == pytest.approx(-np.sort(-scores)[:, :3].ravel(), rel=1e-12)


def test_does_not_shuffle_customer_service_cross_product(spark):
    num_customers, num_services = 4000, 300
    orders = spark.range(4 * num_customers).selectExpr(
        "string(id div 4) AS cliente_id",
        f"string(pmod(hash(id), {num_services})) AS servico",
        "DATE'2024-01-01' AS data_entrada",
        "'Concluído' AS status",
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recommendations.recommend_services(orders, CUTOFF).collect()
    )
    assert shuffle_bytes < 3 * num_customers * num_services

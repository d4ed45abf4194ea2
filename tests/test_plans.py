"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from pitlake.jobs.order_book import OrdersTable
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.plans.cleaning.queries import clean_ordens
from pitlake.plans.dashboard import cards
from pitlake.plans.dashboard.filters import Filters
from pitlake.plans.dashboard.queries import cards_filtered
from pitlake.plans.results.queries import top_mecanicos
from pitlake.sources.keyed_batch import KeyedBatch
from pitlake.sources.workspace import materialize
from tests.rows import clean, order
from tests.support import collect_tuples


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_cleaning_preaggregates_shuffles_once_and_parses_each_value_once(
    spark, data_dir, plan_of
):
    plan = plan_of(clean_ordens(spark, str(data_dir / "sf0.001")))
    assert parse_operators(plan).count("Exchange") == 1
    assert "partial_min" in plan
    assert plan.count("RLIKE") == len(ORDERS.parsers)


def test_top_n_query_prunes_columns_and_avoids_full_sort(spark, processed, plan_of):
    plan = plan_of(top_mecanicos(spark, processed("sf0.001")))
    assert "EqualTo(status,Concluído)" in plan
    assert (
        "struct<mecanico:string,status:string,valor_total:double,dias_servico:int>"
        in plan
    )
    assert "TakeOrderedAndProject" in parse_operators(
        plan
    ) and "Sort" not in parse_operators(plan)


def test_all_saved_views_share_one_scan(spark, processed, plan_of):
    assert (
        parse_operators(plan_of(cards_filtered(spark, processed("sf0.001")))).count(
            "Scan"
        )
        == 1
    )


def test_date_filter_prunes_month_partitions(spark, tmp_path):
    table = OrdersTable(spark, str(tmp_path))
    days = ["2024-02-29", "2024-03-14", "2024-03-15", "2024-04-10", "2024-04-11"]
    table.load(clean(spark, ORDERS, [order(day, data_entrada=day) for day in days]))
    (february_file,) = tmp_path.glob("ordens/ano=2024/mes=2/*.parquet")
    february_file.write_bytes(b"not Parquet")
    date_filter = Filters(since=date(2024, 3, 15), until=date(2024, 4, 10))
    assert collect_tuples(cards.kpis(table.orders(), date_filter)) == [
        (2, 100.0, 200.0, 100.0)
    ]


def test_batch_lookup_pushes_down_key_range(spark, tmp_path, plan_of):
    table = materialize(spark.range(100))
    batch = KeyedBatch.stored(spark.range(40, 61, 20), "id", str(tmp_path))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,60)" in plan_of(
        batch.matches(table)
    )
    assert sorted(collect_tuples(batch.matches(table))) == [(40,), (60,)]


def test_whitespace_padded_id_does_not_widen_batch_key_range(spark, tmp_path):
    table = spark.createDataFrame(
        [" O1", " O8", "O1", "O7", "O8", "O9"], "string"
    ).toDF("id")
    batch = KeyedBatch.stored(
        table.where("id IN (' O8', 'O7', 'O9')"), "id", str(tmp_path)
    )
    assert sorted(collect_tuples(table.where(batch.in_key_range))) == [
        (" O8",),
        ("O7",),
        ("O8",),
        ("O9",),
    ]


def test_batch_lookup_skips_gap_between_disjoint_key_ranges(spark, tmp_path, plan_of):
    table = materialize(
        spark.range(0, 10**6, 100).selectExpr("format_string('OS%09d', id) AS id")
    )
    batch_df = table.where("id = 'OS000000100' OR id >= 'OS000700000'")
    batch = KeyedBatch.stored(batch_df, "id", str(tmp_path))
    assert table.where(batch.in_key_range).count() == 3001
    assert re.search(
        r"PushedFilters: .*Or\(.*GreaterThanOrEqual", plan_of(batch.matches(table))
    )

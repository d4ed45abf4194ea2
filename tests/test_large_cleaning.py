"""Tests for cleaning tables above the broadcast threshold. All rows are synthetic."""

from __future__ import annotations

import gzip

import pytest

from pitlake.entities import ORDENS
from pitlake.jobs.clean import clean_lake
from pitlake.jobs.landing import land_tables
from pitlake.operators import dedup
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.sources.raw import read_raw, write_raw
from pitlake.sources.workspace import materialize
from tests.awkward import write_tables
from tests.rows import order, raw
from tests.support import files, sort_rows, large_table_session, measure_shuffle_bytes


def test_rows_with_unique_keys_are_not_shuffled(at_scale, tmp_path):
    column_exprs = (
        f"md5(concat(id, '{name}')) AS {name}" for name in ORDENS.columns[1:]
    )
    orders_df = at_scale.range(10_000).selectExpr(
        "string(id % 9900) AS ordem_id", *column_exprs
    )
    write_raw(orders_df, str(tmp_path), ORDENS)
    deduped_df = ORDERS.tally(read_raw(at_scale, str(tmp_path), ORDENS))
    assert (
        measure_shuffle_bytes(at_scale, deduped_df.collect)
        < sum(map(len, files(tmp_path).values())) / 5
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_bitmap_collisions_do_not_affect_deduplicated_rows_or_counts(
    spark, monkeypatch, adaptive
):
    monkeypatch.setattr(dedup, "_BLOCKS", 2)
    monkeypatch.setattr(dedup, "_WORDS", 2)
    session = large_table_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    rows = [
        order(str(n % 500), mecanico=[None, "", "a", "B"][n % 7 % 4])
        for n in range(700)
    ]
    rows += [order(None), order(""), *[order("hot")] * 50]
    materialized_df = materialize(raw(session, ORDENS, rows))
    for dedup_fn in (ORDERS.tally, ORDERS.deduplicate):
        actual = dedup_fn(materialized_df)
        expected = dedup_fn(raw(spark, ORDENS, rows))
        assert actual.dtypes == expected.dtypes
        assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("split_files", [False, True])
def test_invalid_header_preserves_previous_output_with_unique_keys(
    at_scale, tmp_path, split_files
):
    layer_paths = str(tmp_path / "raw"), str(tmp_path / "processed")
    land_tables(
        at_scale, write_tables(tmp_path / "in", ordens=[order("1")]), layer_paths[0]
    )
    counts = clean_lake(at_scale, *layer_paths, split_files=split_files)
    assert counts.pop("ordens") == (1, 1) and set(counts.values()) == {(0, 0)}
    files_before = files(tmp_path / "processed" / "ordens")
    header = ORDENS.header.replace("mecanico,servico", "servico,mecanico")
    (tmp_path / "raw" / "ordens" / "extra.csv").write_text(f"{header}\n2,C1\n")
    with pytest.raises(Exception, match="CSV header"):
        clean_lake(at_scale, *layer_paths, split_files=split_files)
    assert files(tmp_path / "processed" / "ordens") == files_before


def test_compressed_landing_matches_uncompressed_text_and_rows(spark, tmp_path):
    rows = [order("1", servico=' "Freio",\nà mão\\ '), order(None), order("1")]
    input_dir = write_tables(tmp_path / "in", ordens=rows)
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    land_tables(spark, input_dir, str(plain_dir))
    land_tables(spark, input_dir, str(gzip_dir), compressed=True)
    assert sorted(map(gzip.decompress, files(gzip_dir).values())) == sorted(
        files(plain_dir).values()
    )
    assert sort_rows(read_raw(spark, str(gzip_dir), ORDENS)) == sort_rows(rows)

"""Read/write round-trip tests for each storage layer. All corrupted text is synthetic."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.entities import ORDENS, PECAS
from pitlake.sources.deliveries import parse_delivered_rows, read_deliveries
from pitlake.sources.locations import exists, require_disjoint_paths
from pitlake.sources.parquet import overwrite_table
from pitlake.sources.raw import read_raw, write_raw
from pitlake.sources.results import read_numbered_report, write_report
from pitlake.sources.workspace import (
    materialize,
    release,
    get_shared_folder,
    materialize_step,
)
from tests.awkward import EDGE_CASE_TEXT
from tests.rows import raw, spare
from tests.support import sort_rows, collect_tuples


@pytest.mark.parametrize(
    "alphabet", ['a ,"\\\t#é\N{WRENCH}\N{BYTE ORDER MARK}', 'a ,"\\\n\r']
)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_raw_layer_round_trip_preserves_values(spark, tmp_path_factory, alphabet, data):
    value_strategy = st.none() | st.text(alphabet, max_size=5)
    rows = data.draw(
        st.lists(st.tuples(*[value_strategy] * 7), min_size=40, max_size=60)
    )
    rows += [tuple(PECAS.columns), (None,) * 7, ("   ",) + (None,) * 6]
    raw_dir = str(tmp_path_factory.mktemp("raw"))
    assert write_raw(raw(spark, PECAS, rows), raw_dir, PECAS) == len(rows)
    expected = [tuple(value or None for value in row) for row in rows]
    assert sort_rows(read_raw(spark, raw_dir, PECAS)) == sort_rows(expected)


def test_large_raw_file_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spares = raw(session, PECAS, [spare(str(n)) for n in range(500)])
    write_raw(spares.coalesce(1), str(tmp_path), PECAS)
    raw_df = read_raw(session, str(tmp_path), PECAS, split_files=True)
    assert raw_df.rdd.getNumPartitions() > 4
    assert raw_df.count() == 500


def test_report_is_single_csv_preserving_order_and_values(at_scale, tmp_path):
    amounts = [33971225.51, 1e7, -0.01, None, 1e40]
    rows = [
        (-n, label, amounts[n % 5])
        for n, label in enumerate([*EDGE_CASE_TEXT, "a\r\nb", "\r"])
    ]
    report = at_scale.createDataFrame(
        rows, "n int, label string, amount double"
    ).orderBy("n")
    assert write_report(report, str(tmp_path)) == len(rows)

    (file,) = tmp_path.glob("*.csv")
    text = file.read_text(encoding="utf-8")
    assert text.startswith("n,label,amount\n")
    assert ",33971225.51\n" in text and ",10000000\n" in text
    assert collect_tuples(
        read_numbered_report(at_scale, str(tmp_path), report.schema)
    ) == [(*row, line_no) for line_no, row in enumerate(reversed(rows), start=1)]


def test_reads_delivered_files_from_directory(spark, tmp_path):
    orders_dir = tmp_path / "from the shops" / "ordens"
    orders_dir.mkdir(parents=True)
    (orders_dir / "good.csv").write_text(
        f'{ORDENS.header}\r\n1,"C,""1""",Zé\r\n', encoding="utf-8-sig"
    )
    (orders_dir / "bad.csv").write_text("id;cliente\n2;C2\n", encoding="utf-8")
    parsed_df = parse_delivered_rows(
        read_deliveries(spark, str(orders_dir.parent)), ORDENS
    )
    assert collect_tuples(parsed_df) == [
        ("ordens/good.csv", "1", 'C,"1"', "Zé", *[None] * 8, True)
    ]


@pytest.mark.parametrize(
    "other", ["{}/lake", "{}/lake/", "file:{}/x/../lake", "{}/lake/ordens", "{}"]
)
def test_rejects_overlapping_paths_after_normalization(spark, tmp_path: Path, other):
    require_disjoint_paths(spark, raw=f"{tmp_path}/lake", processed=f"{tmp_path}/lake2")
    with pytest.raises(ValueError, match="overlap"):
        require_disjoint_paths(
            spark, raw=f"{tmp_path}/lake", processed=other.format(tmp_path)
        )


def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_warehouse():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:///tables"}
    session = SimpleNamespace(sparkContext=context, conf=conf)
    assert get_shared_folder(session) == "hdfs:///tables/_working"
    conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_materialize_step_deletes_its_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    intermediates = []

    def run_step(factor: int):
        intermediates.append(
            materialize(input_df.select((input_df.id * factor).alias("id")))
        )
        return intermediates[0].where("id > 0")

    assert (
        sort_rows(materialize_step(run_step, 2)) == [(2,), (4,)]
        and input_df.count() == 3
    )
    assert not any(exists(spark, file) for file in intermediates[0].inputFiles())


def test_release_deletes_only_temporary_tables(spark, tmp_path):
    temp_df = materialize(spark.range(3))
    permanent_df = overwrite_table(spark.range(3), str(tmp_path))
    release(temp_df.where("id > 0"), permanent_df)
    assert temp_df.count() == permanent_df.count() == 3
    release(temp_df)
    assert not any(exists(spark, file) for file in temp_df.inputFiles())

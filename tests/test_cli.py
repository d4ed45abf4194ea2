"""End-to-end tests for the CLI, from raw tables to results."""

from __future__ import annotations

import shlex

import pytest

from pitlake.cli import main
from pitlake.entities import ORDENS
from tests.awkward import write_tables
from tests.rows import customer, message, stock_movement, order, spare
from tests.support import collect_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    write_tables(
        tmp_path / "tables",
        clientes=[customer("C1")],
        pecas=[spare("P1")],
        estoque=[stock_movement("M1")],
        ordens=[
            order("1"),
            order("1"),
            order("2", mecanico="Ana", valor_servico="250"),
        ],
        ordens_envios=[message(1, 0, "3", data_entrada="2024-02-01")],
    )

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_batch_commands_end_to_end(spark, tmp_path, run):
    assert "raw/ordens: 3 rows" in run("land --tables @tables --raw @raw")
    refresh_output = run("refresh --raw @raw --processed @processed --results @results")
    assert (
        "processed/ordens: 2 rows" in refresh_output
        and "results/top_mecanicos: 2 rows" in refresh_output
    )
    assert "quarantine/ordens: 1 rows" in run(
        "quarantine --raw @raw --target @quarantine"
    )
    assert "350.0" in run(
        "sql --processed @processed --results @results 'TABLE receita_mensal'"
    )

    run(
        "dashboard --processed @processed --target @cards --since 2024-01-10 --mechanic Ana"
    )
    (export_path,) = (tmp_path / "cards" / "card_kpis").glob("*.csv")
    assert export_path.read_text().splitlines()[1] == "1,100.0,250.0,250.0"
    card_output = run(
        "dashboard --processed @processed --target @cards --card card_top_mecanicos"
    )
    assert (
        card_output == "dashboard/card_top_mecanicos: 2 rows\n" and export_path.exists()
    )

    run("load-orders --processed @processed --target @book")
    assert "1 months" in run(
        "merge-orders --messages @tables/ordens_envios.parquet --target @book"
    )
    run("query card_kpis --tables @book --output @answer")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        (3, 100.0, 450.0, 150.0)
    ]
    assert "0 months" in run("compact --table @book/ordens")
    assert "star/dim_mechanic: 3 rows" in run(
        "star --processed @processed --target @star"
    )
    layer_args = "--raw @raw --processed @processed --results @results"
    assert "1 customers" in run(f"expire {layer_args} --cutoff 2025-01-01")


def test_cube_query_overwrites_existing_target(spark, tmp_path, run):
    spark.range(99).write.parquet(str(tmp_path / "cube"))
    run("query dashboard_cube --tables @tables --target @cube")
    assert spark.read.parquet(str(tmp_path / "cube")).count() == 12


def test_delivered_files_are_audited_landed_and_streamed(spark, tmp_path, run):
    (tmp_path / "inbox" / "ordens").mkdir(parents=True)
    csv_text = f"{ORDENS.header}\n{','.join(order('1'))}\n"
    (tmp_path / "inbox" / "ordens" / "a.csv").write_text(csv_text, encoding="utf-8")
    (tmp_path / "inbox" / "ordens" / "b.csv").write_text("wrong\n")
    assert "bad_header" in run("audit --deliveries @inbox")
    assert "raw/ordens: 1 rows" in run("land-deliveries --deliveries @inbox --raw @raw")
    rejected_df = spark.read.parquet(str(tmp_path / "raw" / "set_aside"))
    assert collect_tuples(rejected_df.select("caminho", "conteudo")) == [
        ("ordens/b.csv", "wrong\n")
    ]
    assert "processed/ordens: 1 rows" in run(
        "load-deliveries --deliveries @inbox --processed @new"
    )
    run("stream files --feed @inbox --target @live")
    streamed_df = spark.read.parquet(str(tmp_path / "live" / "result"))
    assert collect_tuples(streamed_df.select("ordem_id")) == [("1",)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("quarantine --raw @raw --target @raw/rejects", "overlap"),
        ("stream kpis --feed @feed --target @live", "needs --processed"),
        ("query card_kpis --tables @tables --cutoff 2025-01-01", "takes no --cutoff"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)


def test_every_query_is_listed_with_a_description(run):
    lines = run("list").splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)

"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from costbook.cli import main
from costbook.queries.catalog import get_all_queries
from tests.support import values, write_tables
from tests.worked_month import make_worked_example_rows


def test_list_prints_every_query_with_one_line_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in get_all_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_rejects_malformed_period():
    with pytest.raises(SystemExit):
        main(["run", "--data", "in", "--books", "out", "--period", "November"])


def test_month_costing_reporting_and_close_end_to_end(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", make_worked_example_rows())
    common_args = [
        "--data",
        data_dir,
        "--books",
        str(tmp_path / "books"),
        "--period",
        "2019-11",
    ]
    report_args = [
        "query",
        "gross_margin",
        *common_args,
        "--out",
        str(tmp_path / "margin"),
        "--format",
        "csv",
    ]

    assert main(report_args) == 1
    assert "has not been costed" in capsys.readouterr().err
    assert main(["close", *common_args]) == 1

    assert main(["run", *common_args, "--fx-residual-base", "product"]) == 0
    assert main(report_args) == 0
    margin_df = spark.read.csv(str(tmp_path / "margin"), header=True, inferSchema=True)
    assert values(margin_df, "net_sales", "cost_of_sales") == [(3250, 4 * 70 + 5 * 255)]
    assert (
        main(["lines", "store_sales", *common_args, "--out", str(tmp_path / "lines")])
        == 0
    )
    edits_df = spark.read.parquet(str(tmp_path / "lines")).selectExpr(
        "line_key", "'seen' AS remark"
    )
    edits_df.write.parquet(str(tmp_path / "edits"))
    assert (
        main(
            ["correct", "store_sales", *common_args, "--edits", str(tmp_path / "edits")]
        )
        == 0
    )
    assert main(["close", *common_args]) == 1
    assert main(["archive", *common_args]) == 1
    assert main(["resume", *common_args]) == 0
    assert main(["close", *common_args]) == 0
    assert main(["rerun", *common_args]) == 1
    assert "is closed" in capsys.readouterr().err
    assert (
        main(["reset", *common_args, "--stages", "valuation", "--even-if-closed"]) == 0
    )
    assert main(report_args) == 1

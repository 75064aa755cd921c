"""Test query plan properties that matter at cluster scale but do not show in small results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from costbook import jobs
from costbook.jobs import Books
from costbook.operators.documents import SALES
from costbook.operators.keyed import lookup_join
from costbook.operators.running import with_running_totals
from costbook.operators.screening import get_period_lines
from costbook.plans.inbound import receipt_postings
from costbook.plans.outbound import outbound_postings
from costbook.reports.margin import find_lowest_margin_skus
from costbook.sources.inputs import read_tables
from costbook.sources.scratch import materialize
from tests.support import CONFIG, make_df, make_ledger_df, values


@pytest.fixture
def plan_of(capsys, spark_settings):
    spark_settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, spark_settings, plan_of
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS sku", "id"
    )
    costs_df = (
        spark.range(10_000)
        .groupBy(F.expr("id % 5000 AS sku"))
        .agg(F.count("*").alias("cost"))
    )
    totals_df = (
        lookup_join(skewed_df, costs_df, ["sku"])
        .groupBy("sku")
        .agg(F.expr("sum(cost * id) AS value"))
    )
    assert sum(row.value for row in totals_df.collect()) == 2 * sum(range(90_000))
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize("postings", [receipt_postings, outbound_postings])
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, spark_settings, plan_of, messy_dir, postings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(postings(read_tables(spark, messy_dir), CONFIG))
    assert not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "color_code#" in line
    ]
    document_scans = [line for line in scans if "item_master" not in line]
    assert document_scans
    assert all("EqualTo(ap_date,2019-11-01)" in line for line in document_scans)


def test_reading_one_month_of_loaded_documents_prunes_partitions(
    spark, plan_of, messy_dir, tmp_path
):
    books = Books.at(spark, messy_dir, tmp_path)
    jobs.load_documents(books)
    plan = plan_of(get_period_lines(SALES, books.tables(), CONFIG))
    lines_scan, groups_scan = (line for line in plan.splitlines() if "FileScan" in line)
    assert "2019-11-01" in lines_scan.split("PartitionFilters: ")[1].split("]")[0]
    assert "store_sales_groups" in groups_scan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_lowest_margin_skus_apply_partial_limit_before_shuffle(spark, plan_of):
    costed_df = materialize(
        make_ledger_df(spark, [dict(source="sale", qty=-1, amount_lc=-1)])
    )
    assert "row_number(), 10, Partial" in plan_of(find_lowest_margin_skus(costed_df))


def test_running_totals_split_skewed_group_into_blocks(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    group_sizes = {"hot": 600, "cold": 5, None: 40}
    quantities = {
        name: [rng.randint(-9, 9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    rows = [
        dict(store=name, position=position, qty=qty)
        for name in group_sizes
        for position, qty in enumerate(quantities[name])
    ]
    rng.shuffle(rows)
    schema = {"store": "string", "position": "int", "qty": "bigint"}
    totals_df = with_running_totals(
        make_df(spark, schema, rows), ["store"], ["position"], ["qty"]
    )

    assert set(values(totals_df, "store", "position", "running_qty", "total_qty")) == {
        (name, position, running_qty, sum(quantities[name]))
        for name in group_sizes
        for position, running_qty in enumerate(itertools.accumulate(quantities[name]))
    }
    assert totals_df.filter("store = 'hot'").select("_block").distinct().count() > 4

"""Tests for read, sort and write volumes and task parallelism in the month-end jobs."""

import shutil
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from costbook import jobs
from costbook.functions.dates import add_months
from costbook.functions.digests import CHECKSUM_TYPE, checksum
from costbook.jobs import Books, Stage, outputs
from costbook.jobs.bases import find_changed_dependencies
from costbook.jobs.corrections import find_cleanup_candidates
from costbook.jobs.stages import store_outbound
from costbook.operators.documents import MOVEMENTS, SALES
from costbook.plans.month import PostedMonth, build_complete_ledger
from costbook.queries.periods import reset_outbound
from costbook.session import get_broadcast_threshold
from costbook.sources.inputs import read_stream, read_tables
from costbook.sources.parquet import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING
from costbook.sources.scratch import materialize
from costbook.sources.store import Table, TableStore
from costbook.streaming.sales import LateSalesRouter
from tests.support import (
    CONFIG,
    NOV,
    make_df,
    make_ledger_df,
    corrupt_files,
    tables,
    values,
    write_tables,
)
from tests.worked_month import make_worked_example_rows

SALE = dict(
    ap_date=NOV, sales_date=datetime(2019, 11, 5), store_code="S001", quantity=1
)
OPEN_NOVEMBER = [dict(kind="period", ap_date=NOV, closed=0)]


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("place", ["store", "scratch"])
def test_single_task_output_is_read_in_parallel(spark, spark_settings, tmp_path, place):
    spark_settings({"spark.sql.files.maxPartitionBytes": "4m"})
    hash_columns = {f"hash_{n}": F.xxhash64("id", F.lit(n)) for n in range(6)}
    df = spark.range(0, 500_000, 1, 1).withColumns(hash_columns)
    if place == "store":
        store = TableStore(spark, str(tmp_path))
        table = Table("hashes", dict(df.dtypes))
        store.replace(table, df)
        written_df = store.read(table)
    else:
        written_df = materialize(df)
    assert written_df.count() == 500_000
    assert count_nonempty_partitions(written_df) >= 3


def test_sparse_periods_do_not_reduce_read_parallelism(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.files.minPartitionNum": "4"})
    sparse_periods = [None, *(date(2019, month, 1) for month in (8, 9, 10))]
    for part in range(4):
        sales = [SALE | dict(quantity=n) for n in range(500)]
        sales += [SALE | dict(ap_date=month) for month in sparse_periods]
        rows = dict(store_sales=sales, period_settings=[] if part else OPEN_NOVEMBER)
        source = write_tables(tmp_path / "source", rows, f"part-{part}")
    books = Books.at(spark, source, tmp_path / "books")
    jobs.roll_late_documents(books, [SALES])

    lines_df = books.daybook(SALES).lines(NOV)
    assert values(lines_df.groupBy("given_period").count()) == [
        *((m, 4) for m in sparse_periods),
        (NOV, 2000),
    ]
    period_partitions = lines_df.select(
        "given_period", F.spark_partition_id()
    ).collect()
    assert (
        len({partition_id for month, partition_id in period_partitions if month == NOV})
        == 4
    )


def test_opening_stock_is_materialized_without_null_columns(spark):
    stock = dict(
        kind="book", ap_date=date(2019, 10, 1), store_code="S001", qty=3, amount=6
    )
    store = dict(warehouse_code="S001", store_type="Retail")
    inputs = tables(spark, stock_balances=[stock], warehouse_master=[store])
    ledger_df = build_complete_ledger(make_ledger_df(spark, []), inputs, CONFIG)
    assert values(ledger_df, "source", "qty", "amount_lc", "tariff_amt") == [
        ("opening", 3, 6, None)
    ]
    assert "tariff_amt" not in spark.read.parquet(*ledger_df.inputFiles()).columns


def test_only_duplicate_and_unnormalized_lines_are_cleanup_candidates(spark):
    columns = {"digest": "bigint", "store_code": "string", "color_code": "string"}
    clean_rows = [(1, "S001", "BK"), (2, None, None)]
    candidate_rows = [
        (3, "S001", None),
        (3, "S001", None),
        (4, " S001", None),
        (5, None, "bk"),
    ]
    lines_df = make_df(
        spark, columns, [dict(zip(columns, row)) for row in clean_rows + candidate_rows]
    )
    assert values(find_cleanup_candidates(SALES, lines_df)) == candidate_rows


def test_cleanup_reads_only_open_periods(spark, tmp_path):
    sales = [
        SALE,
        SALE,
        SALE | dict(store_code="s002"),
        SALE | dict(ap_date=date(2019, 10, 1)),
    ]
    rows = dict(store_sales=sales, period_settings=OPEN_NOVEMBER)
    books = Books.at(spark, write_tables(tmp_path / "source", rows), tmp_path / "books")
    books.catch_up(tables=[SALES])
    october_files = list(
        (tmp_path / "books").rglob("given_period=2019-10-01/*.parquet")
    )
    assert october_files
    corrupt_files(october_files)

    jobs.tidy_documents(books)
    assert values(books.daybook(SALES).lines(NOV), "store_code") == [
        ("S001",),
        ("S002",),
    ]


POSTED_SALES_COUNT = 3000


@pytest.fixture(scope="module")
def closed_october(tmp_path_factory):
    """Write input tables with a single file of posted sales for a closed month."""
    october = dict(kind="period", ap_date=date(2019, 10, 1), closed=1)
    sale = SALE | dict(ap_date=october["ap_date"], allocated_flg=1)
    rows = dict(
        store_sales=[sale] * POSTED_SALES_COUNT,
        period_settings=[october, *OPEN_NOVEMBER],
    )
    return write_tables(tmp_path_factory.mktemp("closed_october"), rows)


@pytest.fixture
def spilled_bytes(spark):
    """Force sorts to spill once they hold a third of `POSTED_SALES_COUNT` rows.

    Yield a function that returns the bytes spilled by a job group (the test's own by default).
    """
    sc = spark.sparkContext
    test_group_id = uuid.uuid4().hex
    jvm_sc = sc._jsc.sc()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"

    def get_spilled_bytes(group_id=test_group_id):
        jvm_sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        final_stage_ids = [
            max(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(group_id)
        ]
        assert final_stage_ids
        return sum(
            jvm_sc.statusStore().lastStageAttempt(n).memoryBytesSpilled()
            for n in final_stage_ids
        )

    spark.conf.unset(MAX_OPEN_FILES_SETTING)
    jvm_sc.conf().set(threshold_key, str(POSTED_SALES_COUNT // 3))
    sc.setLocalProperty("spark.jobGroup.id", test_group_id)
    yield get_spilled_bytes
    sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.conf().remove(threshold_key)


def test_lines_are_archived_without_sorting(
    spark, closed_october, tmp_path, spilled_bytes
):
    books = Books.at(spark, closed_october, tmp_path)
    jobs.archive_periods(books, date(2019, 10, 1))
    assert books.daybook(SALES).archived_lines().count() == POSTED_SALES_COUNT
    assert spilled_bytes() == 0


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    df = spark.range(0, 500, 1, 1).withColumn(
        "part", F.col("id") % (MAX_OPEN_FILES + 3)
    )
    store = TableStore(spark, str(tmp_path))
    table = Table("parts", dict(df.dtypes), ("part",))
    store.replace(table, df)
    assert values(store.read(table)) == values(df)


def test_lines_are_loaded_without_sorting(
    spark, closed_october, tmp_path, spilled_bytes
):
    totals_df = jobs.load_documents(Books.at(spark, closed_october, tmp_path))
    assert values(totals_df, "doc_kind", "line_count") == [("sale", POSTED_SALES_COUNT)]
    assert spilled_bytes() == 0


def test_reset_ingests_lines_without_sorting(
    spark, closed_october, tmp_path, spilled_bytes
):
    books = Books.at(spark, closed_october, tmp_path)
    jobs.reset_stages(books, NOV, Stage.OUTBOUND)
    assert books.daybook(SALES).lines(NOV).count() == POSTED_SALES_COUNT
    assert spilled_bytes() == 0


def test_roll_forward_ingests_lines_without_sorting(
    spark, closed_october, tmp_path, spilled_bytes
):
    books = Books.at(spark, closed_october, tmp_path)
    assert jobs.roll_late_documents(books, [SALES]).isEmpty()
    assert books.daybook(SALES).lines().count() == POSTED_SALES_COUNT
    assert spilled_bytes() == 0


def test_sales_are_routed_without_sorting(
    spark, closed_october, tmp_path, spilled_bytes
):
    sales_df = read_stream(spark, closed_october, SALES.name)
    settings_df = read_tables(spark, closed_october)["period_settings"]
    router = LateSalesRouter(sales_df, settings_df, str(tmp_path))
    query = router.start()
    query.awaitTermination()
    assert values(router.result(), "route", "line_count") == [
        ("posted", POSTED_SALES_COUNT)
    ]
    assert spilled_bytes(str(query.runId)) == 0


def run_with_row_metric(spark, metric, action):
    """Run an action and return its result and a Spark row metric summed over all its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds}
    assert stage_ids
    return result, sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(n), metric)() for n in stage_ids
    )


@pytest.mark.parametrize(
    "digests",
    [[2**63 - 1] * 3, [-(2**63)] * 3, [-1, 2**22, -(2**44) - 1, None], [None], []],
)
def test_checksum_is_exact_sum_of_digests(spark, digests):
    df = make_df(spark, {"digest": "bigint"}, [dict(digest=value) for value in digests])
    total_df = df.agg(checksum("digest").alias("total"))
    non_null_digests = [value for value in digests if value is not None]
    assert total_df.dtypes == [("total", CHECKSUM_TYPE)]
    assert total_df.first().total == (
        sum(non_null_digests) if non_null_digests else None
    )


@pytest.mark.parametrize(
    "dates",
    [
        [datetime(2019, 11, 1), datetime(2019, 11, 30, 23, 59, 59, 999999)],
        [None, datetime(2019, 11, 5), datetime(2020, 1, 31)],
        [None],
    ],
)
def test_rebooked_lines_are_read_without_shuffling_entire_original_period(
    spark, spark_settings, tmp_path, dates
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    october_sale = SALE | dict(
        ap_date=date(2019, 10, 1), sales_date=datetime(2019, 10, 31, 23, 59)
    )
    rebooked_sales = [
        october_sale | dict(sales_date=timestamp, allocated_flg=0)
        for timestamp in dates
    ]
    rows = dict(store_sales=[SALE, *rebooked_sales, *[october_sale] * 1000])
    books = Books.at(spark, write_tables(tmp_path / "source", rows), tmp_path / "books")
    books.catch_up(tables=[SALES])
    daybook = books.daybook(SALES)
    period = F.expr(f"IF(allocated_flg = 0, DATE '{NOV}', ap_date)")
    daybook.rebook(lambda groups_df: groups_df.withColumn("ap_date", period))

    actual, records_shuffled = run_with_row_metric(
        spark,
        "shuffleWriteRecords",
        lambda: values(daybook.lines(NOV), "given_period", "sales_date"),
    )
    assert actual == [
        (line["ap_date"], line["sales_date"]) for line in (*rebooked_sales, SALE)
    ]
    assert records_shuffled < 100


TRANSFER = dict(kind="transfer", ap_date=NOV, doc_date=datetime(2019, 11, 5), qty=2)


def test_outbound_stage_scans_stored_movements_once(spark, tmp_path):
    templates = [TRANSFER, TRANSFER | dict(kind="special", move_type="SPECIAL INPUTS")]
    warehouse_codes = ["S001", *["X001"] * 500]
    movements = [
        line | dict(document_warehouse=code)
        for line in templates
        for code in warehouse_codes
    ]
    rows = dict(
        stock_movements=movements, warehouse_master=[dict(warehouse_code="S001")]
    )
    books = Books.at(spark, write_tables(tmp_path / "source", rows), tmp_path / "books")
    books.catch_up(tables=[MOVEMENTS])

    _, records_read = run_with_row_metric(
        spark, "inputRecords", lambda: store_outbound(books, books.tables(NOV), CONFIG)
    )
    postings = values(books.load(outputs.LEDGER), "source", "qty")
    assert postings == [("special", 2), ("transfer_out", -2)]
    assert records_read < 2 * len(movements)


UNSOLD_ITEM_COUNT = 1000


@pytest.fixture(scope="module")
def costed_november(spark, tmp_path_factory):
    """Return a directory with `source` and `books` for a costed month with a large item master."""
    base_dir = tmp_path_factory.mktemp("costed_november")
    rows = make_worked_example_rows()
    rows["item_master"] += [
        dict(style_color_code=f"U{n}") for n in range(UNSOLD_ITEM_COUNT)
    ]
    jobs.run_month(
        Books.at(spark, write_tables(base_dir / "source", rows), base_dir / "books"),
        CONFIG,
    )
    return base_dir


@pytest.fixture
def costed_books(spark, costed_november, tmp_path):
    """Return a copy of the `costed_november` books in the test's temporary directory."""
    books_dir = shutil.copytree(costed_november / "books", tmp_path / "books")
    return Books.at(spark, costed_november / "source", books_dir)


def test_write_down_of_valued_month_does_not_read_ledger(costed_books, tmp_path):
    ledger_files = list((tmp_path / "books" / "ledger").rglob("*.parquet"))
    assert ledger_files
    corrupt_files(ledger_files)
    stored_df = costed_books.load(outputs.IMPAIRMENT, NOV)
    summary_df = costed_books.costed_month(CONFIG).write_down().summary
    assert values(summary_df, *stored_df.columns) == values(stored_df) != []


def test_posted_month_preview_does_not_materialize_opening_stock(spark):
    stock = dict(
        kind="book", ap_date=date(2019, 10, 1), store_code="S001", qty=3, amount=6
    )
    store = dict(warehouse_code="S001", store_type="Retail")
    inputs = tables(spark, stock_balances=[stock], warehouse_master=[store])
    ledger_df = PostedMonth(make_ledger_df(spark, []), inputs, CONFIG).ledger
    assert values(ledger_df, "source", "qty", "amount_lc") == [("opening", 3, 6)]
    assert ledger_df.inputFiles() == []


MANY_MONTHS = [
    None,
    *(add_months(NOV, -months_ago) for months_ago in reversed(range(39))),
]
SALES_PER_MONTH = POSTED_SALES_COUNT // len(MANY_MONTHS)


@pytest.fixture
def long_history(spark, spark_settings, tmp_path):
    """Return empty books whose single source sales file spans more than `MAX_OPEN_FILES` periods."""
    spark_settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    assert len(MANY_MONTHS) > MAX_OPEN_FILES
    sales = [SALE | dict(ap_date=month) for month in MANY_MONTHS] * SALES_PER_MONTH
    rows = dict(store_sales=sales, period_settings=OPEN_NOVEMBER)
    return Books.at(spark, write_tables(tmp_path / "source", rows), tmp_path / "books")


def test_long_history_is_loaded_without_sorting(long_history, spilled_bytes):
    totals_df = jobs.load_documents(long_history)
    assert values(totals_df, "ap_date", "line_count") == [
        (m, SALES_PER_MONTH) for m in MANY_MONTHS
    ]
    assert spilled_bytes() == 0


def test_reset_ingests_long_history_without_sorting(long_history, spilled_bytes):
    long_history.catch_up([NOV], [SALES])
    jobs.reset_stages(long_history, NOV, Stage.OUTBOUND)
    assert long_history.daybook(SALES).lines(NOV).count() == POSTED_SALES_COUNT
    assert spilled_bytes() == 0


def test_roll_forward_ingests_long_history_without_sorting(long_history, spilled_bytes):
    assert (
        jobs.roll_late_documents(long_history, [SALES]).count()
        == POSTED_SALES_COUNT - SALES_PER_MONTH
    )
    assert spilled_bytes() == 0


def test_roll_forward_does_not_shuffle_unchanged_lines(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    on_time_transfers = [
        TRANSFER | dict(document_warehouse=f"W{n}") for n in range(5000)
    ]
    late_transfer = TRANSFER | dict(
        ap_date=date(2019, 10, 1), document_warehouse="S001"
    )
    rows = dict(
        stock_movements=[late_transfer, *on_time_transfers],
        period_settings=OPEN_NOVEMBER,
    )
    rows["stock_movements"] += [late_transfer | dict(allocated_flg=1)] * 100
    books = Books.at(spark, write_tables(tmp_path / "source", rows), tmp_path / "books")
    rolled_df = jobs.roll_late_documents(books, [MOVEMENTS])

    actual, records_shuffled = run_with_row_metric(
        spark,
        "shuffleWriteRecords",
        lambda: values(rolled_df, "warehouse_code", "new_ap_date"),
    )
    assert actual == [("S001", NOV)]
    assert records_shuffled == 0


def test_change_detection_does_not_shuffle_unchanged_dependencies(spark, costed_books):
    actual, records_shuffled = run_with_row_metric(
        spark,
        "shuffleWriteRecords",
        lambda: values(find_changed_dependencies(costed_books, CONFIG)),
    )
    assert actual == []
    assert records_shuffled < UNSOLD_ITEM_COUNT


def test_restart_does_not_read_overwritten_opening_rows(costed_books, tmp_path):
    expected = values(costed_books.load(outputs.LEDGER, NOV))
    opening_files = list((tmp_path / "books").rglob("change_class=Beginning/*.parquet"))
    assert opening_files
    corrupt_files(opening_files)

    jobs.reset_stages(costed_books, NOV, Stage.VALUATION)
    jobs.resume_month(costed_books, CONFIG)
    assert values(costed_books.load(outputs.LEDGER, NOV)) == expected


@pytest.mark.parametrize("limit", ["-1", "1k"])
def test_reset_returns_large_groups_without_sorting_lines(
    spark, spark_settings, tmp_path, spilled_bytes, limit
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    source_warehouses = ["S001"] * POSTED_SALES_COUNT + [f"W{n:03}" for n in range(500)]
    posted_flag = dict(allocated_flg=1)
    rows = dict(
        store_sales=[SALE | posted_flag | dict(ap_date=None)] * POSTED_SALES_COUNT,
        stock_movements=[
            TRANSFER | posted_flag | dict(document_warehouse=code)
            for code in source_warehouses
        ],
        period_settings=OPEN_NOVEMBER,
    )
    lines_df = reset_outbound(spark, write_tables(tmp_path, rows))
    assert values(
        lines_df, "doc_kind", "warehouse_code", "ap_date", "allocated_flg"
    ) == [
        *[("sale", "S001", NOV, 1)] * POSTED_SALES_COUNT,
        *(("transfer", code, NOV, None) for code in source_warehouses),
    ]
    assert spilled_bytes() == 0


@pytest.mark.parametrize(
    "setting, size",
    [("-1", -1), ("512", 512), ("4096b", 4096), ("256k", 2**18), ("10MB", 10 * 2**20)],
)
def test_get_broadcast_threshold_parses_size_units(
    spark, spark_settings, setting, size
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_broadcast_threshold(spark) == size

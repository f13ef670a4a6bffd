"""Test the physical plan properties that the checks rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, spark_partition_id, when

from stockproof import audit_findings, read_ledger
from stockproof.audit import checks
from stockproof.audit.findings import count_nightly_findings
from stockproof.audit.history import run_full_history_audit
from stockproof.defaults import DEFAULTS
from stockproof.operators.joins import join_group_summary, join_group_summary_if_keyed
from stockproof.operators.ordered import order_by_id, position, with_running_aggregates
from stockproof.triage.overview import worst_products
from stockproof.tuning.coverage import check_coverage
from tests.support import rows, operator_row_counts, write_tables


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with auto-broadcast disabled and skew thresholds low enough for test data."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def ledger(session, edge_folder):
    return read_ledger(session, edge_folder)


@pytest.fixture(scope="module")
def hot(session):
    """Build a skewed DataFrame in which a third of the rows share one key."""
    id_col = col("id")
    return session.range(0, 90_000_000, 1000, 12).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col % 9973)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_scans(table: str, df: DataFrame) -> list[str]:
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def largest_task_share(df: DataFrame) -> float:
    sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    return max(sizes) / sum(sizes)


def test_audit_plan_has_no_python_udfs_or_nested_loop_joins(ledger):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_executed_plan(audit_findings(ledger, DEFAULTS)),
    )


def test_price_check_pushes_filters_down_to_scan(ledger):
    scans = get_file_scans("movements", checks.issue_price_mismatches(ledger, DEFAULTS))
    (amount_scan,) = [scan for scan in scans if "amount" in scan]
    assert "LessThan(qty,-0.9" in amount_scan
    for scan in scans:
        assert (
            "GreaterThanOrEqual(movement_date,2024-01-27)" in scan
            and "EqualTo(movement_type,37)" in scan
        )
        assert "flags" not in scan


def test_value_check_scans_movements_once_and_only_above_cutoff(ledger):
    (scan,) = get_file_scans(
        "movements", checks.line_value_mismatches(ledger, DEFAULTS)
    )
    assert re.search(r"owner_id#\d+L > (Reused)?Subquery", scan)
    assert "struct<movement_type:int,owner_id:bigint,amount:decimal(18,6)>" in scan


@pytest.mark.parametrize(
    "check", [checks.lines_without_movements, checks.dangling_reservations]
)
def test_unmatched_row_checks_use_anti_join(ledger, check):
    assert "LeftAnti" in get_executed_plan(check(ledger, DEFAULTS))


def test_worst_products_applies_group_limit_before_shuffle(ledger):
    plan = get_executed_plan(
        worst_products(run_full_history_audit(ledger, DEFAULTS), ledger.products)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_join_group_summary_avoids_hot_key_skew_of_plain_join(hot):
    key_counts = hot.groupBy("key").count()
    assert largest_task_share(hot.join(key_counts, "key", "left")) > 1 / 3
    assert largest_task_share(join_group_summary(hot, key_counts, "key")) < 1 / 10


def test_running_aggregates_avoid_hot_key_skew(hot):
    assert (
        largest_task_share(
            with_running_aggregates(hot, ["key"], order_by_id("id"), place=position())
        )
        < 1 / 10
    )


def test_null_join_keys_cause_no_skew_and_stay_unmatched(hot):
    nullable_key_df = hot.withColumn("key", nullif("key", lit(0)))
    joined_df = join_group_summary_if_keyed(
        nullable_key_df, nullable_key_df.groupBy("key").count(), "key", "id"
    )
    assert largest_task_share(joined_df) < 1 / 10
    assert rows(joined_df.select(isnull("key"), isnull("count")).distinct()) == [
        (False, False),
        (True, True),
    ]


def test_building_checks_triggers_no_spark_jobs(session, ledger):
    ledger.require()
    scheduler = session.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    get_executed_plan(audit_findings(ledger, DEFAULTS))
    get_executed_plan(checks.price_mismatches_with_corrections(ledger, DEFAULTS))
    assert scheduler.numTotalJobs() == jobs_before


@pytest.fixture(scope="module")
def crowded_lot(ledger_of):
    """Build a ledger with 1,000 mismatches and 1,000 corrections on one lot, using default session settings."""
    base_row = {
        "movement_type": 37,
        "lot_id": 1,
        "movement_date": DEFAULTS.as_of,
        "amount": 1,
    }
    variants = [{"qty": 1}, {"qty": 0, "movement_subtype": 89, "flags": 16}]
    movements = [base_row | variants[i % 2] | {"movement_id": i} for i in range(2000)]
    return ledger_of(lots=[{"lot_id": 1, "unit_price": 10}], movements=movements)


def test_mismatch_correction_pairs_of_one_lot_are_balanced_across_tasks(
    spark, crowded_lot
):
    num_tasks = min(spark.sparkContext.defaultParallelism, 16)
    for query, total in (
        (checks.price_mismatches_with_corrections, 1_000_000),
        (audit_findings, 1_001_000),
    ):
        sizes = [
            size
            for _, size in rows(
                query(crowded_lot, DEFAULTS).groupBy(spark_partition_id()).count()
            )
        ]
        assert sum(sizes) == total and max(sizes) <= 2 * total / num_tasks


def test_digest_counts_notes_without_materializing_them(crowded_lot):
    counts = count_nightly_findings(crowded_lot, DEFAULTS)
    assert rows(counts) == [(1000, 1_000_000)]
    assert max(operator_row_counts(counts)) <= 2000


def test_coverage_does_not_aggregate_movements_of_old_lines(session, tmp_path):
    tables = {
        "stock_docs": [{"doc_id": 1, "doc_date": DEFAULTS.as_of, "doc_subtype": 71}],
        "doc_lines": [{"line_id": 4999, "doc_id": 1, "flags": 0, "qty": 1}],
        "line_index": [{"line_id": 4990, "line_date": DEFAULTS.first_day}],
        "movements": [
            {"movement_id": line, "movement_type": 37, "owner_id": line}
            for line in range(5000)
        ],
    }
    coverage = check_coverage(
        read_ledger(session, write_tables(tmp_path, tables)), DEFAULTS
    )
    assert (3, "sound", 1) in rows(coverage)
    assert max(operator_row_counts(coverage, "Aggregate")) < 20

"""Reading ledgers, and publishing tables."""

import random
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, explode, lit

from stockproof import SchemaError, Store, read_ledger, read_ledger_catalog, scan_ledger
from stockproof.sources import files, keyed
from stockproof.sources.export import load_export
from stockproof.sources.replica import MovementReplica
from stockproof.sources.schemas import SCHEMAS
from stockproof.workspace import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from tests.support import rows, operator_row_counts, values

DAY = date(2024, 1, 30)


def test_columns_can_be_mapped_from_the_sources_names(spark, edge):
    theirs = edge.products.toDF("id", "code")
    ledger = scan_ledger(
        spark,
        {"products": theirs},
        {"products": {"product_id": "id", "product_code": "code"}},
    )
    assert rows(ledger.products) == rows(edge.products)


def test_a_missing_file_is_a_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table lots is missing"):
        read_ledger(spark, str(tmp_path)).table("lots")


def test_a_ledger_can_come_from_the_catalog_and_do_without_its_index(spark, edge):
    edge.doc_lines.withColumn("remark", lit("ignored")).createOrReplaceGlobalTempView(
        "doc_lines"
    )
    ledger = read_ledger_catalog(spark, "global_temp")
    assert rows(ledger.with_derived_index().line_index) == rows(edge.line_index)
    with pytest.raises(SchemaError, match="table line_index is missing"):
        ledger.table("line_index")


def test_a_transaction_is_seen_whole_or_not_at_all(spark, tmp_path):
    root = str(tmp_path / "a folder [with] odd {signs} 100%")
    store = Store(spark, root)
    store.publish("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.transaction():
        store.append("numbers", spark.range(5, 7))
        store.properties["step"] = 1
        assert values(Store(spark, root).read("numbers"), "id") == [0, 1]
        raise InterruptedError
    assert store.properties == {}

    with store.transaction():
        store.append("numbers", spark.range(8, 9))
        store.properties["step"] = 2
    reopened = Store(spark, root)
    assert (values(reopened.read("numbers"), "id"), reopened.properties) == (
        [0, 1, 8],
        {"step": 2},
    )


def test_a_second_writer_cannot_overwrite_the_first(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.publish("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second.publish("numbers", spark.range(9))
    with pytest.raises(RuntimeError, match="inside"):
        first.replace("numbers", spark.range(3))
    assert values(Store(spark, str(tmp_path)).read("numbers"), "id") == [0]


def test_intermediate_tables_go_to_the_shared_folder(spark):
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_a_cluster_must_name_its_shared_folder():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster)


def test_the_export_is_split_into_movements_and_a_quarantine(spark, ledger_of):
    # The broken records are made up for the test.
    texts = [
        "movement_id;;;;;;;;;",
        "1;37;;;;;;2023-09-01; 1,5 ;2",
        "01;37;;;;;;2023-09-01;1.5;3",
        "2;37;;;;;;2023-09-31;;",
        "3;37",
    ]
    records = [
        {"record_id": place, "file_name": "a.txt", "raw_text": text}
        for place, text in enumerate(texts)
    ]
    store = Store(spark)
    outcomes = load_export(
        ledger_of(movement_export=records).table("movement_export"), store
    )
    statuses = [status for _, status in rows(outcomes, "record_id", "status")]
    assert statuses == ["header", "superseded", "loaded", "bad_value", "bad_shape"]
    assert store.read("movements").schema == SCHEMAS["movements"]
    assert rows(store.read("movements"), "movement_id", "qty", "amount") == [
        (1, 1.5, 3)
    ]
    assert rows(store.read("quarantine")) == [
        (3, "a.txt", texts[3], "bad_value"),
        (4, "a.txt", texts[4], "bad_shape"),
    ]


@pytest.mark.parametrize(
    "rewrite_share", [0, 1000], ids=["rewriting the base", "keeping the base"]
)
def test_merges_agree_in_any_order_and_survive_compaction(
    spark, ledger_of, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    monkeypatch.setattr(keyed, "REWRITE_SHARE", rewrite_share)
    rng = random.Random(2)
    moment = datetime(2024, 2, 1, tzinfo=UTC)
    log = [
        {
            "change_id": number,
            "changed_at": moment,
            "op": rng.choice(["insert", "update", "delete"]),
        }
        | {"movement_id": rng.randrange(12), "amount": rng.choice([number, None])}
        for number in range(40)
    ]
    ledger = ledger_of(
        movements=[{"movement_id": each, "amount": -1} for each in range(6, 16)],
        movement_changes=log,
    )
    expected = {each: (each, -1, None) for each in range(6, 16)}
    for change in log:
        expected[change["movement_id"]] = (
            change["movement_id"],
            change["amount"],
            change["change_id"],
        )
        if change["op"] == "delete":
            del expected[change["movement_id"]]

    for start in (30, 10, 20, 30, 0):
        replica = MovementReplica(Store(spark, str(tmp_path))).start_from(
            ledger.movements
        )
        replica.merge(
            ledger.table("movement_changes").filter(
                col("change_id").between(start, start + 9)
            )
        )
    assert rows(replica.read(), "movement_id", "amount", "last_change_id") == sorted(
        expected.values()
    )
    assert (
        len(replica.store.folders("movements"))
        <= 3
        < len(list(Path(tmp_path, "movements", "_versions").iterdir()))
    )


def test_a_lookup_reads_only_the_blocks_that_it_touches(spark):
    table = keyed.KeyedTable(Store(spark), "state", ["id"])
    with table.store.transaction():
        table.load(
            spark.range(400_000).select((col("id") * 7919 % 400_000).alias("id"))
        )
    scattered = list(range(5, 400_000, 33_000))
    for ids, most_rows in (
        (scattered, 2 * len(scattered) * keyed.ROW_GROUP_ROWS),
        ([7, 399_000], 25_000),
    ):
        found = table.lookup(spark.range(1).select(explode(lit(ids))))
        assert rows(found) == [(each,) for each in ids]
        assert 0 < sum(operator_row_counts(found, "Scan parquet")) <= most_rows


def test_opening_a_store_lists_nothing_and_probes_few_manifests(spark):
    store = Store(spark)
    for version in range(1, 71):
        with store.transaction():
            store.properties["step"] = version
        assert store.reopened().properties == {"step": version}
    probes = mock.Mock(wraps=files.exists)
    lists = mock.Mock()
    with mock.patch.multiple(files, exists=probes, names_in=lists):
        assert store.reopened().version == 70
    assert probes.call_count <= 14 and not lists.called

"""Tests for file I/O: declared schemas, CSV, the store and keyed tables."""

import random
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest

from funnelhouse.functions.logic import is_in
from funnelhouse.operators.relational import literal_table
from funnelhouse.session import shared_folder
from funnelhouse.sources import csv_files
from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder, SchemaMismatch
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = {"k": "int", "v": "string"}
SPECIAL_CHARACTERS = 'a ,"\\\n\r\t#\x00\ufeff'


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    rates = spark.sql("SELECT 'EUR' AS currency_code, 1D AS rate_to_eur")
    rates.write.parquet(str(tmp_path / "currency_rates.parquet"))
    tables = InputFolder(spark, tmp_path)
    assert list(tables) == ["currency_rates"]
    with pytest.raises(
        SchemaMismatch, match="rate_to_eur .* is double; effective_from .* missing"
    ):
        tables.check_schema("currency_rates")


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_preserves_values_and_types(spark, tmp_path):
    schema = {
        "n": "bigint",
        "x": "double",
        "at": "timestamp_ntz",
        "code": "string",
        "t": "string",
    }
    texts = [
        " a ",
        'q"q',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#",
        "é😀",
        "null",
        " ",
    ]
    rows = [
        (2**62 + n, n / 3, datetime(2026, 3, 8, 2, 0, 0, n), "007", text)
        for n, text in enumerate(texts)
    ]
    rows += [(None,) * 5, (None,) * 5, (-1, float("-inf"), None, "8", None)]
    Store(spark, tmp_path).replace_csv("out", literal_table(spark, schema, rows))
    loaded = csv_files.read_inferred_csv(spark, tmp_path / "out", line_end="\n")
    assert dict(loaded.dtypes) == schema
    assert_same_rows(loaded.collect(), rows)


def test_csv_round_trip_preserves_special_characters_in_any_column(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=size)
    ]
    rows = list(zip(texts, texts[::-1]))
    Store(spark, tmp_path).replace_csv(
        "out", spark.createDataFrame(rows, "a string, b string")
    )
    loaded = csv_files.read_text_csv(spark, tmp_path / "out", line_end="\n")
    assert_same_rows(loaded.collect(), rows)


def test_inference_widens_types_and_casts_invalid_timestamps_to_null(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(
        b"a,b,c,d,e\r\n1,1,,2026-01-01,soon\r\n1.50,true,,2026-01-02,2026-01-02\r\n"
    )
    loaded = csv_files.read_inferred_csv(spark, path, times=["e"])
    assert_same_rows(
        loaded.collect(),
        [
            (1.0, "1", None, date(2026, 1, 1), None),
            (1.5, "true", None, date(2026, 1, 2), datetime(2026, 1, 2)),
        ],
    )


def test_exact_inference_preserves_numeric_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "os,mixed,speed\n17.1,17.1,17.1\n17.10,17,17.0\n17,,\n"
    )
    loaded = csv_files.read_inferred_csv(
        spark, tmp_path / "in.csv", exact=True
    ).collect()
    assert_same_rows(
        loaded, [("17.1", "17.1", 17.1), ("17.10", "17", 17.0), ("17", None, None)]
    )


def test_invalid_csv_values_raise_with_column_and_count(spark, tmp_path):
    lines = [
        "user_id,device_type,os,device_model,camera_quality_score",
        "a,,,,7",
        "b,,,,TRUE",
    ]
    (tmp_path / "kyc_devices.csv").write_text("\n".join(lines))
    with pytest.raises(SchemaMismatch, match="1 in camera_quality_score"):
        InputFolder(spark, tmp_path)["kyc_devices"]


def test_read_typed_csv_reports_invalid_columns_instead_of_failing(spark, tmp_path):
    (tmp_path / "in.csv").write_text("v,k\na,1\nb,one\n,\n")
    typed = csv_files.read_typed_csv(spark, tmp_path / "in.csv", KEY_VALUE_SCHEMA)
    assert_same_rows(
        typed.collect(), [(1, "a", []), (None, "b", ["k"]), (None, None, [])]
    )


def test_read_delivery_preserves_line_numbers_across_file_splits(
    spark, tmp_path, any_size, configure
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    lines = ["" if n % 50 == 0 else f"line {n}" for n in range(1, 400)]
    for feed in ("deals", "users"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "1.csv").write_bytes("\r\n".join(lines).encode())
    expected = [
        (f"{f}/1.csv", n, t) for f in ("deals", "users") for n, t in enumerate(lines, 1)
    ]
    assert_same_rows(csv_files.read_delivery(spark, tmp_path).collect(), expected)


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/"])
def test_store_rejects_paths_at_or_outside_its_root(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Store(spark, tmp_path).replace(name, spark.range(1))


def test_store_does_not_overwrite_non_table_files(spark, tmp_path):
    notes = tmp_path / "findings" / "notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep")
    with pytest.raises(FileExistsError):
        Store(spark, tmp_path).replace("findings", spark.range(1))
    assert notes.read_text() == "keep"


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    for batch_id, row_count in [(9, 2), (10, 3), (10, 0), (11, 1)]:
        store.replace_part("t", "batch", batch_id, spark.range(row_count))
    assert store.parts("t", "batch") == [9, 10, 11]
    assert_same_rows(store.read("t").collect(), [(0, 9), (1, 9), (0, 11)])


def test_keyed_table_merges_match_dict_model(spark, tmp_path, any_size):
    rng, model, seen_keys = random.Random(3), {}, set()
    table = KeyedTable(
        Store(spark, tmp_path),
        "t",
        ["k"],
        KEY_VALUE_SCHEMA,
        cluster_by=["v"],
        compact_after=2,
    )
    assert table.version() is None and table.read().collect() == []
    for version in range(6):
        delete_key, *upsert_keys = rng.sample(range(6 + version), 4)
        upserts = {key: rng.choice(["a", "b", None]) for key in upsert_keys}
        previous_model, model = model, {
            k: v for k, v in (model | upserts).items() if k != delete_key
        }
        deletes_df = literal_table(spark, {"k": "int"}, [[delete_key]])
        upserts_df = literal_table(spark, KEY_VALUE_SCHEMA, upserts.items())
        table.merge(
            upserts_df, version, deletes_df, is_new=f"NOT {is_in('k', seen_keys)}"
        )
        seen_keys |= {delete_key, *upsert_keys}
        assert dict(table.read().collect()) == model and table.read().count() == len(
            model
        )
    assert dict(table.read(before=5).collect()) == previous_model
    assert table.store.parts("t/base", "change_no") == [1, 3]
    with pytest.raises(ValueError, match="ahead"):
        table.merge(upserts_df, 0)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(Store(spark, tmp_path), "t", ["k"], KEY_VALUE_SCHEMA)
    table.write_base(literal_table(spark, KEY_VALUE_SCHEMA, [(1, "old")]), 0)
    failing_df = spark.range(8).selectExpr(
        "int(id) AS k", "IF(id = 7, raise_error('stop'), '') AS v"
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df, 1)
    assert (table.version(), dict(table.read().collect())) == (0, {1: "old"})
    table.merge(literal_table(spark, KEY_VALUE_SCHEMA, [(1, "new")]), 1)
    assert (table.version(), dict(table.read().collect())) == (1, {1: "new"})

"""Tests that KeyedTable batch writes are atomic and idempotent."""

import pytest
from pyspark.sql.functions import col

from odograph.schemas import BIGINT, TEXT, build_schema
from odograph.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows
from tests.fleets import create_dataframe

SCHEMA = build_schema(key=TEXT, value=BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_dataframe(
        spark, [dict(zip(SCHEMA.names, pair)) for pair in pairs], SCHEMA
    )


def test_new_table_is_empty_with_expected_schema(table):
    assert (table.read().schema, table.read().count(), table.batches()) == (
        SCHEMA,
        0,
        [],
    )


def test_upserts_and_deletes_use_null_safe_key_matching(table, rows):
    table.append("first", rows(("a", 1), ("a", 2), (None, 3), ("", 4), ("b", 5)))
    snapshot_df = table.read()
    table.upsert("second", rows(("a", 6), (None, 7)))
    table.replace("third", rows(("c", 8)), retracted=rows(("b", None)))
    assert_same_rows(table.read(), [("a", 6), (None, 7), ("", 4), ("c", 8)])
    assert snapshot_df.count() == 5


def test_merge_writes_only_new_or_strictly_higher_priority_rows(table, rows):
    table.append("first", rows(("a", 5), ("b", 5), ("c", 5)))
    candidates_df = rows(("a", 4), ("a", 3), ("b", 5), ("c", 6), ("d", 9))
    table.merge("second", candidates_df, col("value"), least_wins=True)
    assert_same_rows(
        table.changes("second"), [("a", 3, False), ("a", 5, True), ("d", 9, False)]
    )


def test_restate_inserts_updates_and_deletes_within_scope(table, rows):
    table.append("first", rows(("a", 1), ("b", 2), ("c", 3), ("outside", 4)))
    scope_df = rows(*((key, 0) for key in "abcd")).select("key")
    table.restate("second", rows(("a", 1), ("b", 7), ("d", 8)), scope_df)
    assert_same_rows(table.read(), [("a", 1), ("b", 7), ("d", 8), ("outside", 4)])
    assert table.changes("second").filter("key = 'a'").isEmpty()


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, table, rows, tmp_path
):
    table.append("first", rows(("a", 1)))
    table.upsert("second", rows(("a", 2), ("b", 2)))
    next(tmp_path.glob("*/batch_name=second/_SUCCESS")).unlink()
    reopened_table = KeyedTable(spark, table.path, SCHEMA, ["key"])
    assert_same_rows(reopened_table.read(), [("a", 1)])
    reopened_table.upsert("second", rows(("a", 2), ("b", 2)))
    assert_same_rows(reopened_table.read(), [("a", 2), ("b", 2)])


def test_reader_sees_new_commits_from_another_writer(spark, table, rows):
    reader = KeyedTable(spark, table.path, SCHEMA, ["key"])
    table.append("first", rows(("a", 1)))
    assert reader.batches() == ["first"]
    table.append("second", rows())
    table.upsert("third", rows(("a", 2)))
    assert_same_rows(reader.read(), [("a", 2)])


def test_compaction_preserves_rows_and_batch_idempotency(table, rows):
    for batch_index in range(5):
        table.upsert(
            f"b{batch_index}",
            rows(("latest", batch_index), (str(batch_index), batch_index)),
        )
    table.upsert("b0", rows(("latest", 0)))
    assert_same_rows(table.read(), [("latest", 4), *((str(n), n) for n in range(5))])
    assert table.batches() == ["b0", "b1", "b2", "b3", "b4"]
    assert not [path for path in table.read().inputFiles() if "batch_name=b1" in path]


def test_compaction_rewrites_only_fragmented_partitions_and_retires_their_files(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2, by="key")
    table.append("first", rows(("busy", 0), ("quiet", 0)))
    for batch_index in (1, 2):
        table.upsert(f"b{batch_index}", rows(("busy", batch_index)))
    assert_same_rows(table.read(), [("busy", 2), ("quiet", 0)])
    assert [path.name for path in tmp_path.glob("*/batch_name=snapshot*/*/*")] == [
        "key=busy"
    ]
    retired_folders = table.retired_folders()
    active_files = table.read().inputFiles()
    assert len(retired_folders) == 5 and all(
        folder.endswith("key=busy") for folder in retired_folders
    )
    assert not [
        file for file in active_files for folder in retired_folders if folder in file
    ]


def test_rejects_path_traversal_in_batch_name(table, rows):
    with pytest.raises(ValueError, match="batch name"):
        table.append("../elsewhere", rows())

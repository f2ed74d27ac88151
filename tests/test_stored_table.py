from __future__ import annotations

import pytest

from offerlens.sources.stored_table import StoredTable
from tests.compare import assert_same_rows, list_data_files
from tests.faults import stopped_while_writing
from tests.markets import make_df

SCHEMA = "part string, key int, value int"
INITIAL_ROWS = [("a", key, 0) for key in range(10)] + [("b", None, 0), ("c", 1, 0)]


def rows(spark, values):
    return make_df(
        spark, [dict(zip(("part", "key", "value"), row)) for row in values], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "my table [1]"), SCHEMA, ["part"])
    assert stored_table.read().isEmpty()
    stored_table.append(rows(spark, INITIAL_ROWS))
    return stored_table


def test_upsert_rewrites_only_partitions_with_changed_rows(spark, table):
    files_before = list_data_files(table.path)
    updates = [("a", 0, 0), ("a", 10, 0), ("b", None, 5), ("b", 2, 0), ("d", 1, 0)]
    table.upsert(rows(spark, updates), ["part", "key"])
    assert_same_rows(table.read(), list({*INITIAL_ROWS, *updates} - {("b", None, 0)}))
    assert {
        path.parent.name for path in files_before - list_data_files(table.path)
    } == {"part=b"}

    files_before = list_data_files(table.path)
    table.upsert(rows(spark, updates), ["part", "key"])
    assert list_data_files(table.path) == files_before


def test_upsert_keeps_existing_rows_unless_superseded(spark, table):
    updates = rows(spark, [("a", 0, -1), ("a", 1, 1)])
    table.upsert(updates, ["part", "key"], supersedes=None)
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.upsert(
        updates,
        ["part", "key"],
        supersedes=lambda new, old: new["value"] > old["value"],
    )
    assert_same_rows(table.read().filter("value != 0"), [("a", 1, 1)])
    assert table.read().count() == len(INITIAL_ROWS)


def test_partition_can_be_emptied_and_repopulated(spark, table):
    table.rewrite({("a",), ("b",)}, lambda df: df.filter("part = 'b'"))
    assert_same_rows(table.read(), INITIAL_ROWS[-2:])
    table.upsert(rows(spark, [("a", None, 3)]), ["part", "key"])
    assert_same_rows(table.read({("a",), ("nowhere",)}), [("a", None, 3)])


def test_recover_completes_interrupted_rewrite_exactly_once(spark, table):
    with stopped_while_writing(table):
        table.rewrite({("a",)}, lambda df: df.selectExpr("part", "key", "1 AS value"))
    assert table.read().count() < len(INITIAL_ROWS)

    table.recover()
    assert_same_rows(table.read({("a",)}), [("a", key, 1) for key in range(10)])
    table.rewrite({("a",)}, lambda df: df.filter("key = 3"))
    table.recover()
    assert_same_rows(table.read({("a",)}), [("a", 3, 1)])


def test_interrupted_rewrite_does_not_revert_later_writes(spark, table):
    with stopped_while_writing(table):
        table.rewrite({("a",)}, lambda df: df)
    table.overwrite(rows(spark, [("a", 7, 7)]))
    table.recover()
    assert_same_rows(table.read({("a",)}), [("a", 7, 7)])

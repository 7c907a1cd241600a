"""Restartable tables, and copies to outside stores. The notes and corrupt records are made up for the tests."""

from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import (
    AS_OF,
    row_multiset,
    make_log_entry,
    sorted_rows,
    make_resolution_log_df,
    make_raw_trades_df,
    trade,
)
from tieout.plans.frames import create_literal_df
from tieout.schemas import RAW_TRADES, RESOLUTION_LOG
from tieout.settings import overridden
from tieout.sources import tables
from tieout.sources.exports import Export, export_csv
from tieout.sources.external import read_source, write_copy
from tieout.sources.tables import KeyedTable, Table
from tieout.sources.writers import TableBusyError, sole_writer

SCHEMA = StructType().add("key", "string").add("value", "integer")


def rows(spark, *pairs):
    return create_literal_df(spark, pairs, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, key=("key",), unique=False
    )


def test_replace_can_read_from_same_table(spark, table):
    assert not table.exists()
    assert table.read().schema == SCHEMA
    table.append(rows(spark, ("a", 1)))
    table.append(rows(spark, ("b", 2)))
    table.replace(table.read().withColumn("value", col("value") * 10))
    assert sorted_rows(table.read()) == [("a", 10), ("b", 20)]
    assert [Path(folder).name for folder in table.expired_folders()] == [
        "00000001-part-",
        "00000002-part-",
    ]


def test_tagged_write_is_idempotent(spark, table):
    for value in (1, 2):
        table.append(rows(spark, ("a", value)), tag="day 1/2: [*]")
    assert (
        sorted_rows(table.read())
        == sorted_rows(table.written_by("day 1/2: [*]"))
        == [("a", 1)]
    )


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table):
    table.replace(rows(spark, ("a", 1)))
    table.replace(rows(spark, ("a", 2)), tag="second")
    next(Path(table.path).glob("*second/_SUCCESS")).unlink()
    assert sorted_rows(table.read()) == [("a", 1)]
    table.replace(rows(spark, ("a", 3)), tag="second")
    assert sorted_rows(table.read()) == [("a", 3)]


@pytest.mark.usefixtures("either_route")
def test_upsert_replaces_or_deletes_all_rows_for_its_keys(spark, keyed):
    initial_rows = [("gone", 0), ("kept", 0), ("kept", 0), *[("many", 0)] * 20]
    keyed.replace(rows(spark, *initial_rows))
    keyed.upsert(
        rows(spark, ("many", 1), ("many", 1), ("new", 1)),
        "one",
        rows(spark, ("gone", 0), ("many", 0)),
    )
    keyed.upsert(rows(spark, ("new", 2)))

    expected = [("kept", 0), ("kept", 0), ("many", 1), ("many", 1), ("new", 2)]
    assert sorted_rows(keyed.read()) == expected
    assert sorted_rows(
        keyed.read_matching(rows(spark, ("new", 0), ("gone", 0)).select("key"))
    ) == [("new", 2)]
    keyed.compact()
    assert sorted_rows(keyed.read()) == expected
    assert (
        sorted_rows(
            keyed.read_matching(
                rows(spark, *initial_rows, ("new", 0)).select("key").distinct(), "one"
            )
        )
        == initial_rows
    )


def test_upserts_trigger_compaction(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 3)
    for value in range(3):
        keyed.upsert(rows(spark, ("a", value)))
    assert len(keyed.expired_folders()) == 3
    assert sorted_rows(keyed.read()) == [("a", 2)]


def test_small_upserts_do_not_rewrite_large_table(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 1)
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "id AS value")
    keyed.replace(large_df)
    keyed.upsert(rows(spark, ("a", 1)))
    assert keyed.expired_folders() == []
    keyed.upsert(large_df.filter("value < 10000"))
    assert len(keyed.expired_folders()) == 3


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_external_copy_round_trips_across_time_zones(spark, tmp_path, file_format):
    notes = [
        None,
        "",
        " x ",
        "\t",
        '"',
        '""',
        "a,b",
        "c\\",
        "\\N",
        "1\r\n2\r3\n",
        "#",
        "ตรวจแล้ว",
        "n" * 70_000,
    ]
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1), None, AS_OF]
    log_df = make_resolution_log_df(
        spark,
        [
            make_log_entry(n, note=note, owner=note, detected=timestamps[n % 3])
            for n, note in enumerate(notes)
        ],
    )
    write_copy(log_df, str(tmp_path / "copy"), file_format)
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert row_multiset(
            read_source(spark, str(tmp_path / "copy"), RESOLUTION_LOG, file_format)
        ) == row_multiset(log_df)


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    alphabet = [
        "",
        "a",
        " ",
        "\t",
        "\r",
        "\n",
        '"',
        ",",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "\U0001f4b1",
    ]
    strings_df = rows(
        spark, *(("".join(chars), None) for chars in product(alphabet, repeat=3))
    )
    write_copy(strings_df.repartition(16), str(tmp_path / "copy"), "csv")
    assert row_multiset(
        read_source(spark, str(tmp_path / "copy"), SCHEMA, "csv")
    ) == row_multiset(strings_df)


@pytest.mark.parametrize(
    "text", ["key,value\na,one\n", "key,value\na,1,extra\n", "value,key\n1,2\n"]
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_source(spark, str(tmp_path / "rows.csv"), SCHEMA, "csv").collect()


def test_read_fails_on_missing_column(spark, tmp_path):
    make_raw_trades_df(spark, [trade("a")]).drop("ingested_at").write.parquet(
        str(tmp_path / "feed")
    )
    with pytest.raises(ValueError, match="lacks the columns ingested_at"):
        read_source(spark, str(tmp_path / "feed"), RAW_TRADES)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_read_fails_on_null_key(spark, tmp_path, file_format):
    write_copy(
        make_resolution_log_df(spark, [make_log_entry(1), make_log_entry(None)]),
        str(tmp_path / "copy"),
        file_format,
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="required column break_id"
    ):
        read_source(
            spark, str(tmp_path / "copy"), RESOLUTION_LOG, file_format
        ).collect()


def test_export_is_named_by_date_and_superseded_without_overwriting(spark, tmp_path):
    folder = str(tmp_path / "out [1]")
    default_path = Path(
        export_csv(rows(spark, ('say "hi"', 1)).coalesce(1), folder, AS_OF)
    )
    named_path = Path(export_csv(rows(spark), folder, AS_OF, "2"))
    export = Export.of_report(spark, folder, AS_OF)
    export.write(rows(spark, ("half", 0)), finish=False)
    assert sorted_rows(export.read(SCHEMA)) == [('say "hi"', 1)]
    export.write(rows(spark, ("again", 2)))
    assert sorted_rows(export.read(SCHEMA)) == [("again", 2)]

    assert (default_path.name, named_path.name) == (
        "break_report_20240329",
        "break_report_20240329_2",
    )
    assert next(default_path.glob("*.csv")).read_text() == 'key,value\n"say ""hi""",1\n'
    assert [path.read_text() for path in named_path.glob("*.csv")] == ["key,value\n"]


def test_concurrent_writer_is_rejected_and_stale_lock_allows_retry(spark, table):
    with sole_writer(table, "one"), pytest.raises(TableBusyError), sole_writer(
        table, "two"
    ):
        table.append(rows(spark, ("never", 0)))
    Path(table.path, "_writers", "killed-0").mkdir()
    with sole_writer(table, "killed"):
        table.append(rows(spark, ("a", 1)), "killed")
    with sole_writer(table):
        assert sorted_rows(table.read()) == [("a", 1)]

"""Landing delivered lines. The malformed lines here are made up for the tests."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    AS_OF,
    LOADED_AT,
    NOON,
    make_delivery,
    make_csv_line,
    make_inbound_lines_df,
    sorted_rows,
    make_raw_trades_df,
    trade,
)
from tieout import Dataset
from tieout.jobs import intake
from tieout.operators import landing


def test_parse_lines_reports_first_violation_per_line(spark):
    expected = {
        make_csv_line("a"): None,
        make_csv_line("a", "-0.004", "-007"): None,
        make_csv_line("a") + ",": "FIELD_COUNT",
        "": "FIELD_COUNT",
        make_csv_line("", quantity="x"): "EMPTY_FIELD",
        make_csv_line("a" * 37, quantity="x"): "TOO_LONG",
        make_csv_line("a", "x", "2147483648"): "BAD_QUANTITY",
        make_csv_line("a", "99999999.995"): "BAD_PRICE",
        make_csv_line("a", "1e2"): "BAD_PRICE",
        make_csv_line("a", at="2023-02-29 10:00:00"): "BAD_TIME",
        make_csv_line("a", at="2024-03-29"): "BAD_TIME",
    }
    parsed_df = landing.parse_lines(
        make_inbound_lines_df(
            spark, [*make_delivery(expected), (99, "Broker", "other.csv", "stray")]
        )
    )
    assert dict(sorted_rows(parsed_df, "line_text", "violation")) == {
        **expected,
        "stray": "BAD_FEED",
    }


def test_prices_round_half_away_from_zero(spark):
    lines_df = make_inbound_lines_df(
        spark,
        make_delivery(
            [
                make_csv_line("a", "1.005"),
                make_csv_line("b", "-1.005"),
                make_csv_line("c", "1.0049"),
            ]
        ),
    )
    assert sorted_rows(landing.parse_valid_lines(lines_df), "price") == [
        (Decimal("-1.01"),),
        (Decimal("1.00"),),
        (Decimal("1.01"),),
    ]


def test_file_ingestion_is_atomic_and_idempotent(spark, warehouse):
    lines_df = make_inbound_lines_df(
        spark,
        make_delivery(
            [make_csv_line("a"), make_csv_line("a")], [make_csv_line("b"), "cut,short"]
        ),
    )
    for _ in range(2):
        intake.land_files(warehouse, lines_df, AS_OF)
    landed_df = warehouse.landed_feeds().stacked()
    assert (
        sorted_rows(landed_df, "source", "trade_id", "ingested_at")
        == [("broker", "a", AS_OF)] * 2
    )
    assert sorted_rows(warehouse.rejected_lines.read(), "feed", "violation") == [
        ("exchange", "FIELD_COUNT")
    ]


def test_empty_delivery_is_noop_unless_replace_is_set(spark, warehouse):
    intake.land_files(
        warehouse,
        make_inbound_lines_df(spark, make_delivery([make_csv_line("a")])),
        AS_OF,
    )
    intake.land_files(
        warehouse, make_inbound_lines_df(spark), AS_OF + timedelta(days=1)
    )
    assert sorted_rows(warehouse.landing["broker"].read(), "trade_id") == [("a",)]
    intake.land_files(
        warehouse, make_inbound_lines_df(spark), AS_OF + timedelta(days=2), replace=True
    )
    assert warehouse.landing["broker"].read().isEmpty()


@pytest.mark.parametrize("replace", [False, True])
def test_empty_delivery_does_not_block_or_overwrite_load_with_same_timestamp(
    spark, warehouse, replace
):
    for lines in ([], [make_csv_line("a")], []):
        intake.land_files(
            warehouse,
            make_inbound_lines_df(spark, make_delivery(lines)),
            AS_OF,
            replace,
        )
    assert sorted_rows(warehouse.landing["broker"].read(), "trade_id") == [("a",)]


def test_file_arriving_before_retry_is_rejected_without_partial_load(spark, warehouse):
    initial_delivery = make_delivery([make_csv_line("a")])
    late_delivery = [
        (8, "broker", "late.csv", make_csv_line("b")),
        (9, "broker", "late.csv", "cut,short"),
    ]
    intake.land_files(warehouse, make_inbound_lines_df(spark, initial_delivery), AS_OF)
    next(Path(warehouse.landing["broker"].path).glob("*/_SUCCESS")).unlink()

    with pytest.raises(intake.LoadTimestampConflictError):
        intake.land_files(
            warehouse,
            make_inbound_lines_df(spark, initial_delivery + late_delivery),
            AS_OF,
        )
    intake.land_files(warehouse, make_inbound_lines_df(spark), AS_OF)
    intake.land_files(
        warehouse,
        make_inbound_lines_df(spark, late_delivery),
        AS_OF + timedelta(hours=1),
    )
    assert sorted_rows(warehouse.landing["broker"].read(), "trade_id") == [("a",)]
    assert sorted_rows(warehouse.rejected_lines.read(), "file_name", "violation") == [
        ("late.csv", "FIELD_COUNT")
    ]


def test_different_delivery_with_same_load_timestamp_is_rejected(spark, warehouse):
    for _ in range(2):
        intake.land_trades(
            warehouse, "broker", make_raw_trades_df(spark, [trade("a")]), AS_OF
        )
    with pytest.raises(intake.LoadTimestampConflictError):
        intake.land_trades(
            warehouse, "broker", make_raw_trades_df(spark, [trade("b")]), AS_OF
        )
    with pytest.raises(intake.LoadTimestampConflictError):
        intake.land_files(
            warehouse,
            make_inbound_lines_df(spark, make_delivery([make_csv_line("c")])),
            AS_OF,
        )
    assert sorted_rows(warehouse.landing["broker"].read(), "trade_id") == [("a",)]


def test_typed_batch_is_loaded_atomically_or_recorded_as_rejected(spark, warehouse):
    valid_batch_rows = [
        trade(" a ", "-1", 0),
        trade(" a ", "-1", 0),
        trade("unstamped", loaded=None),
    ]
    invalid_batch_rows = [
        trade("b", loaded=AS_OF),
        trade("c", symbol=None, loaded=AS_OF),
        trade("d" * 37, loaded=NOON),
    ]
    for input_rows in (
        [],
        valid_batch_rows + invalid_batch_rows,
        valid_batch_rows + invalid_batch_rows,
    ):
        intake.land_batches(
            warehouse, "broker", make_raw_trades_df(spark, input_rows), AS_OF
        )
    landed_rows = sorted_rows(
        warehouse.landing["broker"].read(), "trade_id", "ingested_at"
    )
    assert landed_rows == [(" a ", LOADED_AT), (" a ", LOADED_AT), ("unstamped", AS_OF)]
    rejected_batches = sorted_rows(
        warehouse.rejected_batches.read(), "ingested_at", "violation"
    )
    assert rejected_batches == [(NOON, "TOO_LONG"), (AS_OF, "NO_SYMBOL")]
    with pytest.raises(ValueError, match="lack the columns price"):
        intake.land_batches(
            warehouse,
            "broker",
            make_raw_trades_df(spark, valid_batch_rows).drop("price"),
            AS_OF,
        )


def test_typed_trades_are_validated_against_landing_rules(spark, warehouse):
    intake.land_trades(
        warehouse, "broker", make_raw_trades_df(spark, [trade("a")]), AS_OF
    )
    for invalid_trade in (trade("b", side="SHORT"), trade("b", symbol=None)):
        with pytest.raises(PySparkException, match="does not fit the landing table"):
            intake.land_trades(
                warehouse,
                "broker",
                make_raw_trades_df(spark, [trade("c"), invalid_trade]),
                AS_OF + timedelta(days=1),
            )
    assert sorted_rows(
        warehouse.landing["broker"].read(), "trade_id", "ingested_at"
    ) == [("a", AS_OF)]


def test_ingests_deliveries_from_text_files(spark, warehouse, tmp_path):
    files = {
        "broker/a+b 1%.csv": [make_csv_line("a"), make_csv_line("b")],
        "broker/2.csv": [make_csv_line("c"), ""],
        "other/3.csv": [make_csv_line("d")],
    }
    for name, lines in files.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{text}\n" for text in lines))
    lines = Dataset(spark, str(tmp_path), inbox=str(tmp_path / "inbox")).inbound_lines()
    assert {
        "/".join(path_parts) for path_parts in sorted_rows(lines, "feed", "file_name")
    } == set(files)

    intake.land_files(warehouse, lines, AS_OF)
    assert sorted_rows(warehouse.landing["broker"].read(), "trade_id") == [
        ("a",),
        ("b",),
    ]
    assert sorted_rows(warehouse.rejected_lines.read(), "violation") == [
        ("BAD_FEED",),
        ("FIELD_COUNT",),
    ]

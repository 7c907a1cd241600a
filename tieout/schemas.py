"""Explicit schemas for all input and output tables. Types are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
PRICE_DIFF = DecimalType(11, 2)
MONEY = DecimalType(21, 2)
MONEY_TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)
HOURS = DecimalType(12, 1)

# Maximum string lengths, in code points, accepted by the landing tables.
LANDING_WIDTHS = {"trade_id": 36, "symbol": 10, "side": 4}

# Field metadata key that marks a column as non-nullable.
REQUIRED = "required"


def _build_schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _required(**columns: DataType) -> StructType:
    """Build a schema whose columns must be non-null when read from an external source."""
    return StructType(
        [
            StructField(name, data_type, metadata={REQUIRED: True})
            for name, data_type in columns.items()
        ]
    )


# Inputs
TRADE = _required(
    trade_id=TEXT,
    symbol=TEXT,
    side=TEXT,
    quantity=INT,
    price=PRICE,
    traded_at=TIMESTAMP,
)
RAW_TRADES = _build_schema(TRADE, ingested_at=TIMESTAMP)
INBOUND_LINES = _build_schema(
    _build_schema(line_id=LONG), _required(feed=TEXT, file_name=TEXT, line_text=TEXT)
)
RESOLUTION_LOG = _build_schema(
    _required(break_id=LONG, trade_id=TEXT, break_type=TEXT, priority=TEXT),
    detected_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    resolved_by=TEXT,
    resolution_note=TEXT,
    status=TEXT,
)
ACTIONS = _build_schema(
    _required(action_id=LONG, trade_id=TEXT, action_type=TEXT),
    _build_schema(actor=TEXT, note=TEXT),
    _required(acted_at=TIMESTAMP),
)
LISTED_SYMBOLS = _required(symbol=TEXT)
SCHEDULED_RUNS = _required(run_at=TIMESTAMP)

# Landing and staging
LANDED_TRADES = _build_schema(RAW_TRADES, line_id=LONG)
VALIDATED_LINES = _build_schema(INBOUND_LINES, TRADE, violation=TEXT)
REJECTED_TRADES = _build_schema(RAW_TRADES, source=TEXT, violation=TEXT)
REJECTED_LINES = _build_schema(INBOUND_LINES, violation=TEXT, rejected_at=TIMESTAMP)
STAGED_TRADES = _build_schema(RAW_TRADES, source=TEXT)
STAGED_VERSIONS = _build_schema(STAGED_TRADES, version=TIMESTAMP)
FRESHNESS = _build_schema(
    source=TEXT, newest_load=TIMESTAMP, age_hours=HOURS, status=TEXT
)

# Comparison and reports
OUTCOMES = _build_schema(
    trade_id=TEXT,
    symbol=TEXT,
    side=TEXT,
    traded_at=TIMESTAMP,
    broker_price=PRICE,
    broker_qty=INT,
    exchange_price=PRICE,
    exchange_qty=INT,
    outcome=TEXT,
    priority=TEXT,
    exposure=MONEY,
)
CONDENSED_OUTCOMES = _build_schema(OUTCOMES, pairs=LONG)
BREAK_REPORT = _build_schema(
    trade_id=TEXT,
    symbol=TEXT,
    side=TEXT,
    traded_at=TIMESTAMP,
    break_type=TEXT,
    priority=TEXT,
    broker_value=PRICE,
    exchange_value=PRICE,
    difference=PRICE_DIFF,
    break_category=TEXT,
    priority_order=INT,
)
REPORT_CHANGES = _build_schema(
    trade_id=TEXT, change_kind=TEXT, rows_before=LONG, rows_after=LONG
)
_MATCH_METRICS = _build_schema(
    total_trades=LONG, matched_count=LONG, total_breaks=LONG, match_rate=PERCENT
)
SUMMARY = _build_schema(_build_schema(summary_date=DATE), _MATCH_METRICS, status=TEXT)
SUMMARY_HISTORY = _build_schema(
    SCHEDULED_RUNS,
    _MATCH_METRICS,
    status=TEXT,
    high_count=LONG,
    alert_level=TEXT,
    is_latest=BOOLEAN,
)
VALIDATED_ACTIONS = _build_schema(ACTIONS, verdict=TEXT, break_id=LONG)
SLA_REPORT = _build_schema(
    break_id=LONG,
    trade_id=TEXT,
    break_type=TEXT,
    priority=TEXT,
    status=TEXT,
    detected_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    resolved_by=TEXT,
    resolution_note=TEXT,
    hours_open=HOURS,
    sla_target_hours=INT,
    sla_status=TEXT,
    list_rank=LONG,
)
PAGED_QUEUE = _build_schema(
    _build_schema(
        row_no=LONG, page_no=LONG, page_count=LONG, selected_rows=LONG, total_rows=LONG
    ),
    _build_schema(
        trade_id=TEXT,
        break_id=LONG,
        priority=TEXT,
        symbol=TEXT,
        side=TEXT,
        break_type=TEXT,
        status=TEXT,
    ),
    _build_schema(
        resolved_by=TEXT,
        hours_open=HOURS,
        sla_remaining_hours=HOURS,
        urgency=TEXT,
        sla_status=TEXT,
        is_new=BOOLEAN,
    ),
)
EXPORT_MANIFEST = _build_schema(
    _build_schema(selection=TEXT, export_name=TEXT, row_count=LONG, trade_ids=LONG),
    total_broker_value=MONEY_TOTAL,
    total_difference=MONEY_TOTAL,
)
DAILY_SKETCHES = _build_schema(
    source=TEXT, load_date=DATE, row_count=LONG, sketch=BinaryType()
)

# Run audit records
CHECK_NAME = _build_schema(relation_name=TEXT, column_name=TEXT, check_kind=TEXT)
CHECK_RESULTS = _build_schema(CHECK_NAME, failures=LONG, passed=BOOLEAN)
FAILED_ROWS = _build_schema(
    CHECK_NAME,
    trade_id=TEXT,
    symbol=TEXT,
    side=TEXT,
    traded_at=TIMESTAMP,
    bad_value=TEXT,
)
ALERT_PAYLOAD = _build_schema(text=TEXT)
RUN_RECORD = _build_schema(
    SUMMARY,
    high_breaks=LONG,
    sla_breached=LONG,
    broker_freshness=TEXT,
    exchange_freshness=TEXT,
    failed_checks=LONG,
    alert_level=TEXT,
    run_at=TIMESTAMP,
    succeeded=BOOLEAN,
)

# Recovery audit records
QUARANTINED_TRADES = _build_schema(STAGED_TRADES, reasons=TEXT)
RELEASE_RECORD = _build_schema(
    SUMMARY,
    held_ids=LONG,
    held_rows=LONG,
    held_breaks=LONG,
    failed_checks=LONG,
    high_count=LONG,
    alert_level=TEXT,
)
WITHDRAWN_TRADES = _build_schema(RAW_TRADES, source=TEXT, withdrawn_at=TIMESTAMP)
ROLLBACK_EFFECTS = _build_schema(
    trade_id=TEXT,
    effect=TEXT,
    staged_at=TIMESTAMP,
    staged_rows=LONG,
    breaks_before=LONG,
    breaks_after=LONG,
)

# Tables maintained by the streaming jobs
HALF_HOUR_RATES = _build_schema(
    _build_schema(window_start=TIMESTAMP),
    _MATCH_METRICS,
    high_count=LONG,
    action_required=BOOLEAN,
)
CONTROL_TOTALS = _build_schema(
    symbol=TEXT,
    hour_start=TIMESTAMP,
    broker_rows=LONG,
    exchange_rows=LONG,
    broker_qty=LONG,
    exchange_qty=LONG,
    balanced=BOOLEAN,
)
FEED_GAPS = _build_schema(
    source=TEXT, gap_start=TIMESTAMP, gap_end=TIMESTAMP, gap_hours=HOURS, status=TEXT
)
COUNTERPART_WAITS = _build_schema(
    trade_id=TEXT,
    first_source=TEXT,
    first_seen=TIMESTAMP,
    counterpart_seen=TIMESTAMP,
    deadline=TIMESTAMP,
)
SLA_DEADLINES = _build_schema(
    break_id=LONG, trade_id=TEXT, priority=TEXT, deadline=TIMESTAMP, still_open=BOOLEAN
)

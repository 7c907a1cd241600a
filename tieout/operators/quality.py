"""Data quality checks. Each check can list its violations, and a suite counts them in one scan per relation.

Nulls fail only the not-null checks, and strings are compared exactly.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tieout import labels
from tieout.functions.counting import PAIR_COUNT_COLUMN, count_pairs, pair_weight
from tieout.operators.reports import outcome_counts
from tieout.operators.staging import ROWS_SENT
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import CHECK_RESULTS, DATE, FAILED_ROWS, SUMMARY, TRADE

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted"
RANGE = "range"
FLOOR = "floor"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def check_expression(df: DataFrame, condition: str) -> DataFrame:
    """Return rows where the SQL ``condition`` is false."""
    return df.filter(f"NOT ({condition})")


def _value_counts(df: DataFrame, column: str, per: Sequence[str]) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*per, column)
        .agg(count_pairs(df).alias("row_count"))
    )


def _may_repeat(df: DataFrame, column: str) -> Column:
    """Return a predicate that excludes staged trades known to have been sent once, to avoid shuffling their IDs."""
    return (
        col(ROWS_SENT) > 1
        if column == "trade_id" and ROWS_SENT in df.columns
        else lit(True)
    )


def check_unique(df: DataFrame, column: str, per: Sequence[str] = ()) -> DataFrame:
    """Return each duplicate value of ``column`` with its ``row_count``."""
    return _value_counts(df, column, per).filter(col("row_count") > 1)


def check_accepted_values(
    df: DataFrame,
    column: str,
    accepted_values: Collection[str] | DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each value of ``column`` not in the accepted list or single-column DataFrame, with its ``row_count``."""
    if isinstance(accepted_values, DataFrame):
        counts_df = _value_counts(df, column, per)
        return counts_df.join(accepted_values.toDF(column), column, "left_anti").select(
            *counts_df.columns
        )
    return _value_counts(
        df.filter(~col(column).isin(list(accepted_values))), column, per
    )


def check_match_rate(metrics_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return rows whose ``match_rate`` is below the configured minimum."""
    return check_expression(metrics_df, _match_rate_floor_condition(rules))


def _match_rate_floor_condition(rules: Rules) -> str:
    return f"match_rate >= {rules.floor_rate}"


@dataclass(frozen=True, eq=False)
class Check:
    """A single data quality check in a suite.

    ``rule`` is the required SQL condition for a RANGE or FLOOR check, or the accepted values for an ACCEPTED check.
    UNIQUE and ACCEPTED count distinct failing values; the other kinds count failing rows.
    """

    column: str
    kind: str
    rule: str | Collection[str] | DataFrame | None = None


def _not_null_checks(*columns: str) -> list[Check]:
    return [Check(column, NOT_NULL) for column in columns]


def _range_checks(bounds: str, *columns: str) -> list[Check]:
    return [Check(column, RANGE, f"{column} {bounds}") for column in columns]


def standard_suite(
    listed_symbols_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, list[Check]]:
    """Return the checks that an end-of-day run must pass, keyed by relation name."""
    required_field_checks = _not_null_checks(
        "trade_id", "symbol", "side", "quantity", "price"
    )
    staging_checks = [
        *required_field_checks,
        Check("trade_id", UNIQUE),
        Check("symbol", ACCEPTED, listed_symbols_df),
        Check("side", ACCEPTED, labels.SIDES),
        *_range_checks("> 0", "quantity", "price"),
    ]
    return {
        **{f"staged_{source}": staging_checks for source in labels.SOURCES},
        "matched_trades": [
            *required_field_checks,
            Check("status", ACCEPTED, [labels.MATCHED]),
        ],
        "mismatched_trades": [
            *_not_null_checks(
                "trade_id", "broker_price", "exchange_price", "break_type", "priority"
            ),
            Check("break_type", ACCEPTED, labels.MISMATCH_TYPES),
            Check("priority", ACCEPTED, labels.PRIORITIES),
            *_range_checks(">= 0", "price_diff"),
        ],
        "missing_trades": [
            *_not_null_checks("trade_id", "break_type"),
            Check("break_type", ACCEPTED, labels.MISSING_TYPES),
            Check("priority", ACCEPTED, [labels.HIGH]),
        ],
        "match_summary": [
            *_not_null_checks(*SUMMARY.names),
            Check("status", ACCEPTED, labels.HEALTH_GRADES),
            *_range_checks(">= 0", "total_trades", "matched_count", "total_breaks"),
            *_range_checks("BETWEEN 0 AND 100", "match_rate"),
            Check("match_rate", FLOOR, _match_rate_floor_condition(rules)),
        ],
        "break_report": [
            *_not_null_checks("trade_id", "break_type", "priority"),
            Check("break_type", ACCEPTED, labels.BREAK_TYPES),
            Check("priority", ACCEPTED, labels.PRIORITIES),
            Check("trade_id", UNIQUE),
        ],
    }


def raw_feed_suite() -> dict[str, list[Check]]:
    """Return range checks for the raw feeds. These are non-blocking because staging filters out the failing rows."""
    return {
        f"raw_{source}_trades": _range_checks("> 0", "quantity", "price")
        for source in labels.SOURCES
    }


def _suspect_value(df: DataFrame, check: Check) -> Column:
    """Return a row's candidate violation as a string, or null if the row is known to pass on its own."""
    if check.kind not in (UNIQUE, ACCEPTED):
        condition = (
            f"`{check.column}` IS NOT NULL" if check.kind == NOT_NULL else check.rule
        )
        return expr(f"if(NOT ({condition}), '', NULL)")
    column = col(check.column)
    if isinstance(check.rule, DataFrame):
        return column.cast("string")
    is_candidate = (
        _may_repeat(df, check.column)
        if check.kind == UNIQUE
        else ~column.isin(list(check.rule))
    )
    return when(is_candidate, column.cast("string"))


def filter_suspect_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Filter to rows that may fail any check in a single scan and checkpoint them. ``checks`` must be non-empty.

    All other rows pass every check, so running ``checks`` on the result finds the same failures as on the full input.
    """
    flagged_df, predicates = df, []
    for index, check in enumerate(checks):
        is_candidate = _suspect_value(df, check).isNotNull()
        if isinstance(check.rule, DataFrame):
            flag_col = f"_accepted_{index}"
            accepted_df = (
                check.rule.toDF(check.column).distinct().withColumn(flag_col, lit(True))
            )
            flagged_df = broadcast_join_if_small(
                flagged_df, accepted_df, [check.column], "left"
            )
            is_candidate &= isnull(flag_col)
        predicates.append(is_candidate)
    return checkpoint_to_storage(
        flagged_df.filter(reduce(or_, predicates)).select(*df.columns)
    )


def quality_report(
    relations: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per check with its failure count. Every check runs, even if others fail.

    Each relation is scanned once for candidate violations, which are then aggregated together for the whole suite.
    """
    spark = next(iter(relations.values())).sparkSession
    check_metadata = []
    candidate_dfs = []
    accepted_dfs = []
    for relation, checks in suite.items():
        df = relations[relation]
        values = posexplode(
            array(*(_suspect_value(df, check) for check in checks))
        ).alias("check", "value")
        weighted_df = df.select(values, pair_weight(df).alias(PAIR_COUNT_COLUMN))
        candidate_dfs.append(
            weighted_df.withColumn("check", col("check") + len(check_metadata))
        )
        for check in checks:
            if isinstance(check.rule, DataFrame):
                accepted_df = check.rule.toDF("value")
                accepted_dfs.append(
                    accepted_df.select(
                        lit(len(check_metadata)).alias("check"),
                        col("value").cast("string"),
                    )
                )
            check_metadata.append(
                (len(check_metadata), relation, check.column, check.kind)
            )

    value_counts_df = (
        union_all(candidate_dfs)
        .filter("value IS NOT NULL")
        .groupBy("check", "value")
        .agg(F.sum(PAIR_COUNT_COLUMN).alias("count"))
    )
    if accepted_dfs:
        value_counts_df = value_counts_df.join(
            union_all(accepted_dfs), ["check", "value"], "left_anti"
        )
    check_counts_df = value_counts_df.groupBy("check").agg(
        F.sum("count").alias("rows"),
        count("*").alias("values"),
        count_if(col("count") > 1).alias("repeats"),
    )

    kind = col("check_kind")
    failures = (
        when(kind == UNIQUE, col("repeats"))
        .when(kind == ACCEPTED, col("values"))
        .otherwise(col("rows"))
    )
    return (
        create_literal_df(
            spark,
            check_metadata,
            "check int, relation_name string, column_name string, check_kind string",
        )
        .join(check_counts_df, "check", "left")
        .withColumn("failures", zeroifnull(failures))
        .withColumn("passed", col("failures") == 0)
        .select(*CHECK_RESULTS.names)
    )


def _explode_violations(
    df: DataFrame, relation: str, failure_conditions: Sequence[tuple[Check, Column]]
) -> DataFrame:
    """Explode each input row into one row per check whose failure condition it meets."""
    result_structs = (
        struct(
            lit(check.column).alias("column_name"),
            lit(check.kind).alias("check_kind"),
            col(check.column).cast("string").alias("bad_value"),
            is_violation.alias("offends"),
        )
        for check, is_violation in failure_conditions
    )
    violations_df = df.select(
        "*", lit(relation).alias("relation_name"), inline(array(*result_structs))
    ).filter("offends")
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in FAILED_ROWS
        if field.name not in violations_df.columns
    }
    return violations_df.withColumns(missing_cols).select(*FAILED_ROWS.names)


def find_violating_rows(
    df: DataFrame, relation: str, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per input row and failed check, with the ``bad_value``. ``checks`` must be non-empty.

    Row-level checks share a single scan.
    """
    violation_dfs, row_level_checks = [], []
    for check in checks:
        is_candidate = _suspect_value(df, check).isNotNull()
        candidates_df = df.filter(is_candidate)
        join_keys = [check.column]
        if check.kind == UNIQUE:
            failed_df = broadcast_join_if_small(
                candidates_df,
                check_unique(candidates_df, check.column).select(*join_keys),
                join_keys,
                "left_semi",
            )
        elif isinstance(check.rule, DataFrame):
            failed_df = broadcast_join_if_small(
                candidates_df, check.rule.toDF(*join_keys), join_keys, "left_anti"
            )
        else:
            row_level_checks.append((check, is_candidate))
            continue
        violation_dfs.append(
            _explode_violations(failed_df, relation, [(check, lit(True))])
        )
    return union_all(
        [*violation_dfs, _explode_violations(df, relation, row_level_checks)]
        if row_level_checks
        else violation_dfs
    )


def find_quarantined_trades(
    staged_df: DataFrame, listed_symbols_df: DataFrame
) -> DataFrame:
    """Return trade IDs whose staged rows fail a check in either feed, with comma-separated ``reasons``."""
    failures_by_reason = {
        "BAD_SIDE": staged_df.filter(
            col("side").isNull() | ~col("side").isin(*labels.SIDES)
        ),
        "REPEATED": check_unique(
            staged_df.filter(_may_repeat(staged_df, "trade_id")),
            "trade_id",
            per=["source"],
        ),
        "UNLISTED_SYMBOL": broadcast_join_if_small(
            staged_df, listed_symbols_df, ["symbol"], "left_anti"
        ),
    }
    violations_df = union_all(
        df.select("trade_id", lit(reason).alias("reason"))
        for reason, df in failures_by_reason.items()
    )
    return violations_df.groupBy("trade_id").agg(
        array_join(sort_array(collect_set("reason")), ",").alias("reasons")
    )


def null_violations(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per null value in the checked columns, with the IDs that identify the source row."""
    return union_all(
        check_not_null(tables[table], column).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            *(
                name
                for name in ("trade_id", "break_id")
                if name in tables[table].columns
            ),
        )
        for table, columns in columns_by_table.items()
        for column in columns
    )


def duplicate_trade_ids(staged_df: DataFrame) -> DataFrame:
    """Return trade IDs duplicated within a staged feed. ``variants`` is 1 when the rows are exact duplicates."""
    return (
        staged_df.filter(_may_repeat(staged_df, "trade_id"))
        .groupBy("source", *TRADE.names)
        .count()
        .groupBy("source", "trade_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def unaccepted_values(staged_df: DataFrame, listed_symbols_df: DataFrame) -> DataFrame:
    """Return invalid staged symbols and sides with their row counts per source."""
    # Checkpoint the few distinct combinations so that both checks share one scan of the staged rows.
    combinations_df = checkpoint_to_storage(
        staged_df.groupBy("source", "symbol", "side").agg(
            count("*").alias(PAIR_COUNT_COLUMN)
        )
    )
    return union_all(
        check_accepted_values(
            combinations_df, column, accepted_values, per=["source"]
        ).select(
            "source",
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
            "row_count",
        )
        for column, accepted_values in (
            ("symbol", listed_symbols_df),
            ("side", labels.SIDES),
        )
    )


def match_rate_floor_violations(
    outcomes_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return periods below the minimum match rate. A period is a trade date, or ``all`` for the full history."""
    day = col("traded_at").cast(DATE).alias("day")
    daily_df = outcomes_df.groupBy(day, "outcome", "priority").agg(
        count_pairs(outcomes_df).alias(PAIR_COUNT_COLUMN)
    )
    periods_df = daily_df.withColumn(
        "period", explode(array(lit("all"), col("day").cast("string")))
    )
    violations_df = check_match_rate(outcome_counts(periods_df, "period"), rules)
    return violations_df.select(
        "period", "total_trades", "matched_count", "total_breaks", "match_rate"
    )

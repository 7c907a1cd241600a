-- Every relation is unpivoted to text cells, and each check counts over the cells of its column.
-- uses: staged_trades, matched_trades, mismatched_trades, missing_trades, match_summary, break_report
WITH relations AS (
    SELECT 'staged_' || source AS relation_name, COLUMNS(*)::VARCHAR FROM staged_trades
    UNION ALL BY NAME SELECT 'matched_trades' AS relation_name, COLUMNS(*)::VARCHAR FROM matched_trades
    UNION ALL BY NAME SELECT 'mismatched_trades' AS relation_name, COLUMNS(*)::VARCHAR FROM mismatched_trades
    UNION ALL BY NAME SELECT 'missing_trades' AS relation_name, COLUMNS(*)::VARCHAR FROM missing_trades
    UNION ALL BY NAME SELECT 'match_summary' AS relation_name, COLUMNS(*)::VARCHAR FROM match_summary
    UNION ALL BY NAME SELECT 'break_report' AS relation_name, COLUMNS(*)::VARCHAR FROM break_report
),
cells AS (
    SELECT relation_name, column_name, cell, count(*) AS n
    FROM relations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (relation_name))))
    GROUP BY ALL
),
suite (relation_names, check_kind, column_names, allowed, low, high) AS (
    VALUES
        ('staged_broker staged_exchange matched_trades', 'not_null', 'trade_id symbol side quantity price', '', 0, 0),
        ('staged_broker staged_exchange break_report', 'unique', 'trade_id', '', 0, 0),
        ('staged_broker staged_exchange', 'accepted', 'symbol', NULL, 0, 0),
        ('staged_broker staged_exchange', 'accepted', 'side', 'BUY SELL', 0, 0),
        ('staged_broker staged_exchange', 'range', 'quantity price', '', 0.01, NULL),
        ('matched_trades', 'accepted', 'status', 'MATCHED', 0, 0),
        ('mismatched_trades', 'not_null', 'trade_id broker_price exchange_price break_type priority', '', 0, 0),
        ('mismatched_trades', 'accepted', 'break_type', 'PRICE_MISMATCH QTY_MISMATCH PRICE_AND_QTY_MISMATCH', 0, 0),
        ('mismatched_trades break_report', 'accepted', 'priority', 'HIGH MEDIUM LOW', 0, 0),
        ('mismatched_trades', 'range', 'price_diff', '', 0, NULL),
        ('missing_trades', 'not_null', 'trade_id break_type', '', 0, 0),
        ('missing_trades', 'accepted', 'break_type', 'MISSING_FROM_EXCHANGE MISSING_FROM_BROKER', 0, 0),
        ('missing_trades', 'accepted', 'priority', 'HIGH', 0, 0),
        ('match_summary', 'not_null',
            'summary_date total_trades matched_count total_breaks match_rate status', '', 0, 0),
        ('match_summary', 'accepted', 'status', 'GOOD WARNING CRITICAL', 0, 0),
        ('match_summary', 'range', 'total_trades matched_count total_breaks', '', 0, NULL),
        ('match_summary', 'range', 'match_rate', '', 0, 100),
        ('match_summary', 'floor', 'match_rate', '', 90, NULL),
        ('break_report', 'not_null', 'trade_id break_type priority', '', 0, 0),
        (
            'break_report', 'accepted', 'break_type',
            'PRICE_MISMATCH QTY_MISMATCH PRICE_AND_QTY_MISMATCH MISSING_FROM_EXCHANGE MISSING_FROM_BROKER', 0, 0
        )
),
checks AS (
    SELECT *, unnest(string_split(column_names, ' ')) AS column_name
    FROM (SELECT *, unnest(string_split(relation_names, ' ')) AS relation_name FROM suite)
),
findings AS (
    SELECT
        relation_name, column_name, check_kind,
        CASE
            WHEN check_kind = 'not_null' THEN if(cell IS NULL, n, 0)
            WHEN cell IS NULL THEN 0
            WHEN check_kind = 'unique' THEN if(n > 1, 1, 0)
            WHEN allowed IS NULL THEN if(cell IN (FROM listed_symbols), 0, 1)
            WHEN check_kind = 'accepted' THEN if(list_contains(string_split(allowed, ' '), cell), 0, 1)
            ELSE if(TRY_CAST(cell AS DECIMAL(38, 2)) NOT BETWEEN low AND high, n, 0)
        END AS found
    FROM checks LEFT JOIN cells USING (relation_name, column_name)
)
SELECT relation_name, column_name, check_kind, coalesce(sum(found), 0)::BIGINT AS failures, failures = 0 AS passed
FROM findings
GROUP BY relation_name, column_name, check_kind

-- uses: trade_outcomes
WITH compared AS (
    SELECT 'price' AS field, (broker_price * 100)::BIGINT AS b, (exchange_price * 100)::BIGINT AS e, exposure
    FROM trade_outcomes
    UNION ALL
    SELECT 'quantity', broker_qty, exchange_qty, exposure FROM trade_outcomes
)
SELECT
    field,
    CASE
        WHEN greatest(b, e) IN (10 * least(b, e), 100 * least(b, e), 1000 * least(b, e)) THEN 'DECIMAL_SHIFT'
        WHEN abs(b - e) = if(field = 'price', 1, 100) THEN 'ONE_STEP'
        WHEN list_sort(string_split(b::VARCHAR, '')) = list_sort(string_split(e::VARCHAR, '')) THEN 'REORDERED_DIGITS'
        WHEN levenshtein(b::VARCHAR, e::VARCHAR) = 1 THEN 'ONE_DIGIT'
        ELSE 'OTHER'
    END AS pattern,
    count(*) AS break_count,
    count(*) FILTER (b > e) AS broker_higher,
    CAST(sum(exposure) AS DECIMAL(38, 2)) AS total_exposure
FROM compared
WHERE b <> e
GROUP BY field, pattern

-- uses: trade_outcomes
WITH segments AS (
    SELECT dimension, segment, count(*) AS n, count(*) FILTER (outcome <> 'MATCHED') AS k
    FROM (
        SELECT
            outcome,
            unnest(['symbol', 'trade_date', 'hour', 'quantity_digits']) AS dimension,
            unnest([
                symbol, traded_at::DATE::VARCHAR, hour(traded_at)::VARCHAR,
                length(coalesce(broker_qty, exchange_qty)::VARCHAR)::VARCHAR
            ]) AS segment
        FROM trade_outcomes
    )
    GROUP BY ALL
),
against_the_rest AS (
    SELECT *, sum(n) OVER w - n AS other_n, sum(k) OVER w - k AS other_k, sum(k) OVER w / sum(n) OVER w AS p
    FROM segments
    WINDOW w AS (PARTITION BY dimension)
)
SELECT
    dimension, segment, n AS total_trades, k AS total_breaks,
    CAST((20000 * k + n) // (2 * n) * 0.01 AS DECIMAL(5, 2)) AS break_rate,
    CAST(((20000 * other_k + other_n) // nullif(2 * other_n, 0))::BIGINT * 0.01 AS DECIMAL(5, 2)) AS rate_elsewhere,
    CAST(
        (k / n - other_k / nullif(other_n, 0)) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / nullif(other_n, 0))), 0)
        AS DECIMAL(12, 1)
    ) AS z_score
FROM against_the_rest
WHERE k * other_n > other_k * n AND ln(750) <= greatest(
    k * ln(if(k > 0, k / (n * p), 1)) + (n - k) * ln(if(k < n, (n - k) / (n * (1 - p)), 1)),
    other_k * ln(if(other_k > 0, other_k / (other_n * p), 1))
        + (other_n - other_k) * ln(if(other_k < other_n, (other_n - other_k) / (other_n * (1 - p)), 1))
)

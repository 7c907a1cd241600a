-- uses: break_report
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS list_rank
FROM (
    SELECT 'break_type' AS facet, break_type AS facet_value FROM break_report
    UNION SELECT 'symbol', symbol FROM break_report
)

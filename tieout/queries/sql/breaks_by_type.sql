-- uses: break_report
SELECT
    break_type, break_count,
    CAST((20000 * break_count + breaks) // nullif(2 * breaks, 0) * 0.01 AS DECIMAL(5, 2)) AS share_pct,
    rank() OVER (ORDER BY break_count DESC) AS list_rank
FROM (SELECT break_type, count(*) AS break_count, sum(count(*)) OVER () AS breaks FROM break_report GROUP BY break_type)

-- uses: break_report
SELECT priority, priority_order, count(*) AS break_count FROM break_report GROUP BY ALL

-- uses: break_report
SELECT trade_id, count(*) AS cnt FROM break_report GROUP BY ALL HAVING cnt > 1

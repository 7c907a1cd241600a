-- uses: break_report, end_of_day_restart
WITH old_rows AS (SELECT trade_id, list_sort(list(r)) AS listed FROM break_report r GROUP BY trade_id),
new_rows AS (SELECT trade_id, list_sort(list(r)) AS listed FROM end_of_day_restart r GROUP BY trade_id)
SELECT
    trade_id,
    CASE WHEN o.listed IS NULL THEN 'NEW' WHEN n.listed IS NULL THEN 'CLEARED' ELSE 'CHANGED' END AS change_kind,
    coalesce(len(o.listed), 0) AS rows_before,
    coalesce(len(n.listed), 0) AS rows_after
FROM old_rows o FULL JOIN new_rows n USING (trade_id)
WHERE o.listed IS DISTINCT FROM n.listed

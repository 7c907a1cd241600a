-- uses: judged_lines
SELECT
    feed, file_name,
    count(violation) = 0 AS accepted,
    count(*) - count(violation) AS good_lines,
    count(violation) AS bad_lines,
    CAST(coalesce(sum(price::DECIMAL(21, 2) * quantity) FILTER (violation IS NULL), 0) AS DECIMAL(38, 2)) AS good_value,
    coalesce(string_agg(DISTINCT violation, ',' ORDER BY violation), '') AS violations
FROM judged_lines
GROUP BY feed, file_name

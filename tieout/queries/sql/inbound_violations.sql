-- uses: judged_lines
SELECT line_id, feed, file_name, violation FROM judged_lines WHERE violation IS NOT NULL

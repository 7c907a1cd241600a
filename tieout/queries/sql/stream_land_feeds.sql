-- uses: judged_lines
SELECT * EXCLUDE (file_name, violation) FROM judged_lines WHERE violation IS NULL

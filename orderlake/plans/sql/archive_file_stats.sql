WITH l AS (
  SELECT file_name, line,
         regexp_full_match(line, '\s*') AS blank,
         regexp_replace(line, ':\s*-?(NaN|Infinity)(\s*[,}])', ':0\2', 'g') AS std
  FROM order_archive
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND NOT (
         CASE WHEN coalesce(json_valid(std), false) THEN json_type(std) = 'OBJECT' ELSE false END
         AND NOT starts_with(line, chr(65279)) AND ends_with(trim(line), '}'))) AS bad_lines,
       (count(*) - count(*) FILTER (WHERE blank)) > 100 AS over_cap
FROM l GROUP BY file_name

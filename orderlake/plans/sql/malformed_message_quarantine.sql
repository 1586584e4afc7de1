WITH m AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
  FROM order_messages
), c AS (
  SELECT *, regexp_replace(txt, ':\s*[-+]?(NaN|Infinity)(\s*[,}])', ':0\2', 'g') AS std FROM m
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty'
            ELSE 'not_object' END AS reason,
       txt AS raw_text
FROM c
WHERE value IS NULL OR octet_length(value) = 0
   OR NOT (CASE WHEN coalesce(json_valid(std), false) THEN json_type(std) = 'OBJECT' ELSE false END
           AND NOT starts_with(txt, chr(65279)) AND ends_with(trim(txt), '}'))

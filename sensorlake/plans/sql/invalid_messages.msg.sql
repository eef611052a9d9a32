, reasons AS (
  SELECT "partition", "offset", value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_or_empty'
              WHEN doc IS NULL OR json_array_length(doc) <> 1 THEN 'not_json'
              WHEN json_type(doc, '$[0]') <> 'OBJECT' THEN 'not_object'
              WHEN rid NOT IN (SELECT rid FROM envelope) THEN 'bad_envelope' END AS reason
  FROM parsed
)
SELECT "partition", "offset", value, reason FROM reasons WHERE reason IS NOT NULL

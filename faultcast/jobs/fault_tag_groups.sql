WITH tags AS (
  SELECT serial_number, model, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time_1,
    string_agg(CAST(tag AS VARCHAR), '|' ORDER BY src_order) AS tag
  FROM fault_tags WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
)
SELECT serial_number, model, fault_time_1, tag FROM tags

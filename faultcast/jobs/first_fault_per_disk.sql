WITH ff AS (
  SELECT manufacturer, model, serial_number, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time, tag, src_order
  FROM fault_tags
  WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number ORDER BY src_order) = 1
)
SELECT manufacturer, model, serial_number, fault_time, tag, src_order FROM ff

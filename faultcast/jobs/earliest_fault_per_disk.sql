WITH f AS (
  SELECT manufacturer, model, serial_number, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time, tag, src_order,
    count(*) OVER (PARTITION BY manufacturer, model, serial_number) AS n_faults
  FROM fault_tags WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
)
SELECT manufacturer, model, serial_number, fault_time, tag, src_order, n_faults FROM f
QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number ORDER BY fault_time, src_order) = 1

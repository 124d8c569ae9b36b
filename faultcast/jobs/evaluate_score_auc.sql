WITH s AS (SELECT DISTINCT * FROM disk_scores),
ff AS (
  SELECT manufacturer, model, serial_number, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time, tag, src_order
  FROM fault_tags
  WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number ORDER BY src_order) = 1
),
lab AS (
  SELECT s.*, CASE WHEN datediff('day', s.dt, f.fault_time) BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS label
  FROM s LEFT JOIN ff f USING (manufacturer, model, serial_number)
  WHERE f.fault_time IS NULL OR s.dt <= f.fault_time
),
long AS (
  UNPIVOT lab ON p_0, p_1, p_2, p_3, p_4, p_5, p_6, p_7, p_8, p_9, p_10, p_11, p_12, p_13 INTO NAME model_name VALUE score
),
ranked AS (
  SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY score) + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2.0 AS r
  FROM long
),
agg AS (SELECT model_name, count(*) AS n, sum(label) AS np, sum(CASE WHEN label = 1 THEN r END) AS rs FROM ranked GROUP BY model_name)
SELECT CAST(replace(model_name, 'p_', '') AS INTEGER) AS model_idx, n AS n_rows, CAST(np AS BIGINT) AS n_positive,
  CASE WHEN np > 0 AND n > np THEN (rs - np * (np + 1) / 2.0) / (np * (n - np)) END AS auc
FROM agg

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
)
SELECT CAST(replace(model_name, 'p_', '') AS INTEGER) AS model_idx, CAST(least(floor(score * 10), 9) AS INTEGER) AS score_bin,
  count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_positive, avg(score) AS mean_score, avg(label) AS positive_rate
FROM long GROUP BY ALL

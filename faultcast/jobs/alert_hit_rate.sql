WITH s AS (SELECT DISTINCT * FROM disk_scores),
flagged AS (
  SELECT manufacturer, model, serial_number, dt,
  CAST(coalesce(p_0 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 0), false) AS INTEGER) AS detected_0,
  CAST(coalesce(p_1 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 1), false) AS INTEGER) AS detected_1,
  CAST(coalesce(p_2 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 2), false) AS INTEGER) AS detected_2,
  CAST(coalesce(p_3 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 3), false) AS INTEGER) AS detected_3,
  CAST(coalesce(p_4 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 4), false) AS INTEGER) AS detected_4,
  CAST(coalesce(p_5 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 5), false) AS INTEGER) AS detected_5,
  CAST(coalesce(p_6 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 6), false) AS INTEGER) AS detected_6,
  CAST(coalesce(p_7 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 7), false) AS INTEGER) AS detected_7,
  CAST(coalesce(p_8 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 8), false) AS INTEGER) AS detected_8,
  CAST(coalesce(p_9 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 9), false) AS INTEGER) AS detected_9,
  CAST(coalesce(p_10 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 10), false) AS INTEGER) AS detected_10,
  CAST(coalesce(p_11 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 11), false) AS INTEGER) AS detected_11,
  CAST(coalesce(p_12 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 12), false) AS INTEGER) AS detected_12,
  CAST(coalesce(p_13 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 13), false) AS INTEGER) AS detected_13
  FROM s
),
voted AS (SELECT *, CAST(detected_0 + detected_1 + detected_2 + detected_3 + detected_4 + detected_5 + detected_6 + detected_7 + detected_8 + detected_9 + detected_10 + detected_11 + detected_12 + detected_13 AS INTEGER) AS voting FROM flagged),
ff AS (
  SELECT manufacturer, model, serial_number, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time, tag, src_order
  FROM fault_tags
  WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number ORDER BY src_order) = 1
),
alerts AS (SELECT manufacturer, model, serial_number, dt FROM voted WHERE voting > 7),
per_disk AS (
  SELECT a.manufacturer, a.model, a.serial_number,
    max(CASE WHEN datediff('day', a.dt, f.fault_time) BETWEEN 0 AND 30 THEN 1 ELSE 0 END) AS hit
  FROM alerts a LEFT JOIN ff f USING (manufacturer, model, serial_number) GROUP BY ALL
),
faulted AS (
  SELECT f.* FROM ff f WHERE f.fault_time BETWEEN DATE '2021-07-01' AND DATE '2021-08-11'
    AND EXISTS (SELECT 1 FROM s WHERE s.manufacturer = f.manufacturer AND s.model = f.model AND s.serial_number = f.serial_number)
),
n AS (
  SELECT (SELECT count(*) FROM per_disk) AS n_alerted, (SELECT coalesce(sum(hit), 0) FROM per_disk) AS n_hit,
    (SELECT count(*) FROM faulted) AS n_faulted,
    (SELECT count(*) FROM faulted f JOIN per_disk p USING (manufacturer, model, serial_number) WHERE p.hit = 1) AS n_caught
),
pr AS (
  SELECT *, CASE WHEN n_alerted > 0 THEN n_hit / n_alerted END AS precision,
    CASE WHEN n_faulted > 0 THEN n_caught / n_faulted END AS recall FROM n
)
SELECT CAST(n_alerted AS BIGINT) AS n_alerted, CAST(n_hit AS BIGINT) AS n_hit, CAST(n_faulted AS BIGINT) AS n_faulted,
  CAST(n_caught AS BIGINT) AS n_caught, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr

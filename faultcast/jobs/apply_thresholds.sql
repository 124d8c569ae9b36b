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
voted AS (SELECT *, CAST(detected_0 + detected_1 + detected_2 + detected_3 + detected_4 + detected_5 + detected_6 + detected_7 + detected_8 + detected_9 + detected_10 + detected_11 + detected_12 + detected_13 AS INTEGER) AS voting FROM flagged)
SELECT * FROM voted

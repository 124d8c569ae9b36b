WITH s AS (SELECT DISTINCT * FROM disk_scores)
SELECT manufacturer, model, serial_number, dt, p_0 FROM s WHERE p_0 >= (SELECT threshold FROM ensemble_manifest WHERE model_idx = 0)

WITH s AS (SELECT DISTINCT * FROM disk_scores)
SELECT manufacturer, model, serial_number, dt, p_0 FROM s WHERE dt = DATE '2021-07-20'

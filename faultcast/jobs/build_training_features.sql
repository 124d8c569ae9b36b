WITH validated AS (
  SELECT manufacturer, model, serial_number, dt,
    CASE WHEN isnan(smart_1raw) THEN NULL ELSE smart_1raw END AS smart_1raw,
    CASE WHEN isnan(smart_5raw) THEN NULL ELSE smart_5raw END AS smart_5raw,
    CASE WHEN isnan(smart_7raw) THEN NULL ELSE smart_7raw END AS smart_7raw,
    CASE WHEN isnan(smart_9raw) THEN NULL ELSE smart_9raw END AS smart_9raw,
    CASE WHEN isnan(smart_184raw) THEN NULL ELSE smart_184raw END AS smart_184raw,
    CASE WHEN isnan(smart_187raw) THEN NULL ELSE smart_187raw END AS smart_187raw,
    CASE WHEN isnan(smart_188raw) THEN NULL ELSE smart_188raw END AS smart_188raw,
    CASE WHEN isnan(smart_189raw) THEN NULL ELSE smart_189raw END AS smart_189raw,
    CASE WHEN isnan(smart_192raw) THEN NULL ELSE smart_192raw END AS smart_192raw,
    CASE WHEN isnan(smart_193raw) THEN NULL ELSE smart_193raw END AS smart_193raw,
    CASE WHEN isnan(smart_194raw) THEN NULL ELSE smart_194raw END AS smart_194raw,
    CASE WHEN isnan(smart_198raw) THEN NULL ELSE smart_198raw END AS smart_198raw,
    CASE WHEN isnan(smart_199raw) THEN NULL ELSE smart_199raw END AS smart_199raw,
    CASE WHEN isnan(smart_240raw) THEN NULL ELSE smart_240raw END AS smart_240raw,
    CASE WHEN isnan(smart_241raw) THEN NULL ELSE smart_241raw END AS smart_241raw,
    CASE WHEN isnan(smart_242raw) THEN NULL ELSE smart_242raw END AS smart_242raw,
    CASE WHEN isnan(smart_1_normalized) THEN NULL ELSE smart_1_normalized END AS smart_1_normalized,
    CASE WHEN isnan(smart_3_normalized) THEN NULL ELSE smart_3_normalized END AS smart_3_normalized,
    CASE WHEN isnan(smart_7_normalized) THEN NULL ELSE smart_7_normalized END AS smart_7_normalized,
    CASE WHEN isnan(smart_10_normalized) THEN NULL ELSE smart_10_normalized END AS smart_10_normalized,
    CASE WHEN isnan(smart_187_normalized) THEN NULL ELSE smart_187_normalized END AS smart_187_normalized,
    CASE WHEN isnan(smart_188_normalized) THEN NULL ELSE smart_188_normalized END AS smart_188_normalized,
    CASE WHEN isnan(smart_189_normalized) THEN NULL ELSE smart_189_normalized END AS smart_189_normalized,
    CASE WHEN isnan(smart_195_normalized) THEN NULL ELSE smart_195_normalized END AS smart_195_normalized,
    CASE WHEN isnan(smart_4raw) THEN NULL ELSE smart_4raw END AS smart_4raw,
    CASE WHEN isnan(smart_12raw) THEN NULL ELSE smart_12raw END AS smart_12raw,
    CASE WHEN isnan(smart_190raw) THEN NULL ELSE smart_190raw END AS smart_190raw,
    firmware, collected_at, file_day,
    CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN try_strptime(dt, '%Y%m%d')::DATE END AS day,
    CASE WHEN NOT regexp_full_match(dt, '[0-9]{8}') OR try_strptime(dt, '%Y%m%d') IS NULL THEN 'bad_dt' END AS reason
  FROM disk_smart_log
),
valid AS (
  SELECT manufacturer, model, serial_number, day AS dt, smart_1raw, smart_5raw, smart_7raw, smart_9raw, smart_184raw, smart_187raw, smart_188raw, smart_189raw, smart_192raw, smart_193raw, smart_194raw, smart_198raw, smart_199raw, smart_240raw, smart_241raw, smart_242raw, smart_1_normalized, smart_3_normalized, smart_7_normalized, smart_10_normalized, smart_187_normalized, smart_188_normalized, smart_189_normalized, smart_195_normalized, smart_4raw, smart_12raw, smart_190raw, firmware, collected_at, file_day
  FROM validated WHERE day IS NOT NULL
),
clean AS (
  SELECT manufacturer, model, serial_number, dt, smart_1raw, smart_5raw, smart_7raw, smart_9raw, smart_184raw, smart_187raw, smart_188raw, smart_189raw, smart_192raw, smart_193raw, smart_194raw, smart_198raw, smart_199raw, smart_240raw, smart_241raw, smart_242raw, smart_1_normalized, smart_3_normalized, smart_7_normalized, smart_10_normalized, smart_187_normalized, smart_188_normalized, smart_189_normalized, smart_195_normalized, collected_at, file_day
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number, dt ORDER BY collected_at DESC) = 1
),
ff AS (
  SELECT manufacturer, model, serial_number, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time, tag, src_order
  FROM fault_tags
  WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number ORDER BY src_order) = 1
),
labelled AS (
  SELECT c.*, f.fault_time,
    CAST(datediff('day', c.dt, f.fault_time) AS INTEGER) AS days_to_fault,
    CASE WHEN datediff('day', c.dt, f.fault_time) BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS label
  FROM clean c LEFT JOIN ff f USING (manufacturer, model, serial_number)
),
months AS (
  SELECT manufacturer, model, serial_number, dt, smart_1raw, smart_5raw, smart_7raw, smart_9raw, smart_184raw, smart_187raw, smart_188raw, smart_189raw, smart_192raw, smart_193raw, smart_194raw, smart_198raw, smart_199raw, smart_240raw, smart_241raw, smart_242raw, smart_1_normalized, smart_3_normalized, smart_7_normalized, smart_10_normalized, smart_187_normalized, smart_188_normalized, smart_189_normalized, smart_195_normalized, fault_time, label, strftime(dt, '%Y%m') AS period
  FROM labelled
  WHERE dt >= DATE '2021-03-01' AND dt < DATE '2021-07-01' AND (fault_time IS NULL OR dt <= fault_time)
),
wrows AS (
  SELECT 0 AS window_id, * FROM months WHERE period IN ('202104', '202105')
  UNION ALL
  SELECT 1 AS window_id, * FROM months WHERE period IN ('202105', '202106')
),
reg AS (
  SELECT manufacturer, model, serial_number, min(dt_first) AS dt_first FROM disk_first_seen GROUP BY ALL
),
lg AS (
  SELECT manufacturer, model, serial_number, dt,
    CASE WHEN smart_1raw > -1 THEN ln(1 + smart_1raw) END AS smart_1raw,
    CASE WHEN smart_5raw > -1 THEN ln(1 + smart_5raw) END AS smart_5raw,
    CASE WHEN smart_7raw > -1 THEN ln(1 + smart_7raw) END AS smart_7raw,
    CASE WHEN smart_9raw > -1 THEN ln(1 + smart_9raw) END AS smart_9raw,
    CASE WHEN smart_184raw > -1 THEN ln(1 + smart_184raw) END AS smart_184raw,
    CASE WHEN smart_187raw > -1 THEN ln(1 + smart_187raw) END AS smart_187raw,
    CASE WHEN smart_188raw > -1 THEN ln(1 + smart_188raw) END AS smart_188raw,
    CASE WHEN smart_189raw > -1 THEN ln(1 + smart_189raw) END AS smart_189raw,
    CASE WHEN smart_192raw > -1 THEN ln(1 + smart_192raw) END AS smart_192raw,
    CASE WHEN smart_193raw > -1 THEN ln(1 + smart_193raw) END AS smart_193raw,
    CASE WHEN smart_194raw > -1 THEN ln(1 + smart_194raw) END AS smart_194raw,
    CASE WHEN smart_198raw > -1 THEN ln(1 + smart_198raw) END AS smart_198raw,
    CASE WHEN smart_199raw > -1 THEN ln(1 + smart_199raw) END AS smart_199raw,
    CASE WHEN smart_240raw > -1 THEN ln(1 + smart_240raw) END AS smart_240raw,
    CASE WHEN smart_241raw > -1 THEN ln(1 + smart_241raw) END AS smart_241raw,
    CASE WHEN smart_242raw > -1 THEN ln(1 + smart_242raw) END AS smart_242raw,
    smart_1_normalized,
    smart_3_normalized,
    smart_7_normalized,
    smart_10_normalized,
    smart_187_normalized,
    smart_188_normalized,
    smart_189_normalized,
    smart_195_normalized,
    window_id,
    label
  FROM wrows
),
sl AS (
  SELECT t.*,
    ((t.smart_1raw - l1.smart_1raw) + (t.smart_1raw - l2.smart_1raw) + (t.smart_1raw - l3.smart_1raw)) / 3.0 AS smart_1raw_slope,
    ((t.smart_5raw - l1.smart_5raw) + (t.smart_5raw - l2.smart_5raw) + (t.smart_5raw - l3.smart_5raw)) / 3.0 AS smart_5raw_slope,
    ((t.smart_7raw - l1.smart_7raw) + (t.smart_7raw - l2.smart_7raw) + (t.smart_7raw - l3.smart_7raw)) / 3.0 AS smart_7raw_slope,
    ((t.smart_9raw - l1.smart_9raw) + (t.smart_9raw - l2.smart_9raw) + (t.smart_9raw - l3.smart_9raw)) / 3.0 AS smart_9raw_slope,
    ((t.smart_184raw - l1.smart_184raw) + (t.smart_184raw - l2.smart_184raw) + (t.smart_184raw - l3.smart_184raw)) / 3.0 AS smart_184raw_slope,
    ((t.smart_187raw - l1.smart_187raw) + (t.smart_187raw - l2.smart_187raw) + (t.smart_187raw - l3.smart_187raw)) / 3.0 AS smart_187raw_slope,
    ((t.smart_188raw - l1.smart_188raw) + (t.smart_188raw - l2.smart_188raw) + (t.smart_188raw - l3.smart_188raw)) / 3.0 AS smart_188raw_slope,
    ((t.smart_189raw - l1.smart_189raw) + (t.smart_189raw - l2.smart_189raw) + (t.smart_189raw - l3.smart_189raw)) / 3.0 AS smart_189raw_slope,
    ((t.smart_192raw - l1.smart_192raw) + (t.smart_192raw - l2.smart_192raw) + (t.smart_192raw - l3.smart_192raw)) / 3.0 AS smart_192raw_slope,
    ((t.smart_193raw - l1.smart_193raw) + (t.smart_193raw - l2.smart_193raw) + (t.smart_193raw - l3.smart_193raw)) / 3.0 AS smart_193raw_slope,
    ((t.smart_194raw - l1.smart_194raw) + (t.smart_194raw - l2.smart_194raw) + (t.smart_194raw - l3.smart_194raw)) / 3.0 AS smart_194raw_slope,
    ((t.smart_198raw - l1.smart_198raw) + (t.smart_198raw - l2.smart_198raw) + (t.smart_198raw - l3.smart_198raw)) / 3.0 AS smart_198raw_slope,
    ((t.smart_199raw - l1.smart_199raw) + (t.smart_199raw - l2.smart_199raw) + (t.smart_199raw - l3.smart_199raw)) / 3.0 AS smart_199raw_slope,
    ((t.smart_240raw - l1.smart_240raw) + (t.smart_240raw - l2.smart_240raw) + (t.smart_240raw - l3.smart_240raw)) / 3.0 AS smart_240raw_slope,
    ((t.smart_241raw - l1.smart_241raw) + (t.smart_241raw - l2.smart_241raw) + (t.smart_241raw - l3.smart_241raw)) / 3.0 AS smart_241raw_slope,
    ((t.smart_242raw - l1.smart_242raw) + (t.smart_242raw - l2.smart_242raw) + (t.smart_242raw - l3.smart_242raw)) / 3.0 AS smart_242raw_slope,
    ((t.smart_1_normalized - l1.smart_1_normalized) + (t.smart_1_normalized - l2.smart_1_normalized) + (t.smart_1_normalized - l3.smart_1_normalized)) / 3.0 AS smart_1_normalized_slope,
    ((t.smart_3_normalized - l1.smart_3_normalized) + (t.smart_3_normalized - l2.smart_3_normalized) + (t.smart_3_normalized - l3.smart_3_normalized)) / 3.0 AS smart_3_normalized_slope,
    ((t.smart_7_normalized - l1.smart_7_normalized) + (t.smart_7_normalized - l2.smart_7_normalized) + (t.smart_7_normalized - l3.smart_7_normalized)) / 3.0 AS smart_7_normalized_slope,
    ((t.smart_10_normalized - l1.smart_10_normalized) + (t.smart_10_normalized - l2.smart_10_normalized) + (t.smart_10_normalized - l3.smart_10_normalized)) / 3.0 AS smart_10_normalized_slope,
    ((t.smart_187_normalized - l1.smart_187_normalized) + (t.smart_187_normalized - l2.smart_187_normalized) + (t.smart_187_normalized - l3.smart_187_normalized)) / 3.0 AS smart_187_normalized_slope,
    ((t.smart_188_normalized - l1.smart_188_normalized) + (t.smart_188_normalized - l2.smart_188_normalized) + (t.smart_188_normalized - l3.smart_188_normalized)) / 3.0 AS smart_188_normalized_slope,
    ((t.smart_189_normalized - l1.smart_189_normalized) + (t.smart_189_normalized - l2.smart_189_normalized) + (t.smart_189_normalized - l3.smart_189_normalized)) / 3.0 AS smart_189_normalized_slope,
    ((t.smart_195_normalized - l1.smart_195_normalized) + (t.smart_195_normalized - l2.smart_195_normalized) + (t.smart_195_normalized - l3.smart_195_normalized)) / 3.0 AS smart_195_normalized_slope
  FROM lg t
  LEFT JOIN lg l1 ON l1.manufacturer = t.manufacturer AND l1.model = t.model AND l1.serial_number = t.serial_number AND l1.window_id = t.window_id AND l1.dt = t.dt - 1
  LEFT JOIN lg l2 ON l2.manufacturer = t.manufacturer AND l2.model = t.model AND l2.serial_number = t.serial_number AND l2.window_id = t.window_id AND l2.dt = t.dt - 2
  LEFT JOIN lg l3 ON l3.manufacturer = t.manufacturer AND l3.model = t.model AND l3.serial_number = t.serial_number AND l3.window_id = t.window_id AND l3.dt = t.dt - 3
)
SELECT y.*, y.days_to_last_holiday / (y.days_to_last_holiday + y.days_to_next_holiday) AS day_position
FROM (
SELECT x.window_id,
  x.manufacturer, x.model, x.serial_number, x.dt, x.label,
  x.smart_1raw, x.smart_5raw, x.smart_7raw, x.smart_9raw, x.smart_184raw, x.smart_187raw, x.smart_188raw, x.smart_189raw, x.smart_192raw, x.smart_193raw, x.smart_194raw, x.smart_198raw, x.smart_199raw, x.smart_240raw, x.smart_241raw, x.smart_242raw, x.smart_1_normalized, x.smart_3_normalized, x.smart_7_normalized, x.smart_10_normalized, x.smart_187_normalized, x.smart_188_normalized, x.smart_189_normalized, x.smart_195_normalized, x.smart_1raw_slope, x.smart_5raw_slope, x.smart_7raw_slope, x.smart_9raw_slope, x.smart_184raw_slope, x.smart_187raw_slope, x.smart_188raw_slope, x.smart_189raw_slope, x.smart_192raw_slope, x.smart_193raw_slope, x.smart_194raw_slope, x.smart_198raw_slope, x.smart_199raw_slope, x.smart_240raw_slope, x.smart_241raw_slope, x.smart_242raw_slope, x.smart_1_normalized_slope, x.smart_3_normalized_slope, x.smart_7_normalized_slope, x.smart_10_normalized_slope, x.smart_187_normalized_slope, x.smart_188_normalized_slope, x.smart_189_normalized_slope, x.smart_195_normalized_slope,
  CAST(datediff('day', r.dt_first, x.dt) AS INTEGER) AS days,
  cos(month(x.dt) * pi() / 6) AS month,
  CAST(datediff('day', x.dt, (SELECT min(h.day) FROM holidays h WHERE h.day > x.dt)) AS INTEGER) AS days_to_next_holiday,
  CAST(datediff('day', (SELECT max(h.day) FROM holidays h WHERE h.day < x.dt), x.dt) AS INTEGER) AS days_to_last_holiday
FROM sl x LEFT JOIN reg r USING (manufacturer, model, serial_number)
) y

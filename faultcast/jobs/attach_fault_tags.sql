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
tags AS (
  SELECT serial_number, model, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time_1,
    string_agg(CAST(tag AS VARCHAR), '|' ORDER BY src_order) AS tag
  FROM fault_tags WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
)
SELECT c.manufacturer, c.model, c.serial_number, c.dt, t.fault_time_1, t.tag
FROM clean c LEFT JOIN tags t ON t.serial_number = c.serial_number AND t.model = c.model

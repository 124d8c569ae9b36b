WITH clean AS (
  SELECT manufacturer, model, serial_number, try_strptime(dt, '%Y%m%d')::DATE AS dt,
    CASE WHEN NOT isnan(smart_1raw) THEN smart_1raw END AS smart_1raw, CASE WHEN NOT isnan(smart_5raw) THEN smart_5raw END AS smart_5raw, CASE WHEN NOT isnan(smart_7raw) THEN smart_7raw END AS smart_7raw, CASE WHEN NOT isnan(smart_9raw) THEN smart_9raw END AS smart_9raw, CASE WHEN NOT isnan(smart_184raw) THEN smart_184raw END AS smart_184raw, CASE WHEN NOT isnan(smart_187raw) THEN smart_187raw END AS smart_187raw, CASE WHEN NOT isnan(smart_188raw) THEN smart_188raw END AS smart_188raw, CASE WHEN NOT isnan(smart_189raw) THEN smart_189raw END AS smart_189raw, CASE WHEN NOT isnan(smart_192raw) THEN smart_192raw END AS smart_192raw, CASE WHEN NOT isnan(smart_193raw) THEN smart_193raw END AS smart_193raw, CASE WHEN NOT isnan(smart_194raw) THEN smart_194raw END AS smart_194raw, CASE WHEN NOT isnan(smart_198raw) THEN smart_198raw END AS smart_198raw, CASE WHEN NOT isnan(smart_199raw) THEN smart_199raw END AS smart_199raw, CASE WHEN NOT isnan(smart_240raw) THEN smart_240raw END AS smart_240raw, CASE WHEN NOT isnan(smart_241raw) THEN smart_241raw END AS smart_241raw, CASE WHEN NOT isnan(smart_242raw) THEN smart_242raw END AS smart_242raw, CASE WHEN NOT isnan(smart_1_normalized) THEN smart_1_normalized END AS smart_1_normalized, CASE WHEN NOT isnan(smart_3_normalized) THEN smart_3_normalized END AS smart_3_normalized, CASE WHEN NOT isnan(smart_7_normalized) THEN smart_7_normalized END AS smart_7_normalized, CASE WHEN NOT isnan(smart_10_normalized) THEN smart_10_normalized END AS smart_10_normalized, CASE WHEN NOT isnan(smart_187_normalized) THEN smart_187_normalized END AS smart_187_normalized, CASE WHEN NOT isnan(smart_188_normalized) THEN smart_188_normalized END AS smart_188_normalized, CASE WHEN NOT isnan(smart_189_normalized) THEN smart_189_normalized END AS smart_189_normalized, CASE WHEN NOT isnan(smart_195_normalized) THEN smart_195_normalized END AS smart_195_normalized
  FROM disk_smart_log WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number, dt ORDER BY collected_at DESC) = 1
),
ff AS (
  SELECT manufacturer, model, serial_number, arg_min(try_strptime(fault_time, '%Y-%m-%d')::DATE, src_order) AS fault_time
  FROM fault_tags GROUP BY ALL
),
sided AS (
  SELECT c.*, CASE WHEN f.serial_number IS NULL THEN -1 ELSE datediff('day', c.dt, f.fault_time) END AS side
  FROM clean c LEFT JOIN ff f USING (manufacturer, model, serial_number)
  WHERE f.serial_number IS NULL OR datediff('day', c.dt, f.fault_time) BETWEEN 0 AND 60
),
cells AS (
  SELECT manufacturer, model, side, 'smart_1raw' AS metric, CASE WHEN smart_1raw > -1 THEN smart_1raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_5raw' AS metric, CASE WHEN smart_5raw > -1 THEN smart_5raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_7raw' AS metric, CASE WHEN smart_7raw > -1 THEN smart_7raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_9raw' AS metric, CASE WHEN smart_9raw > -1 THEN smart_9raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_184raw' AS metric, CASE WHEN smart_184raw > -1 THEN smart_184raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_187raw' AS metric, CASE WHEN smart_187raw > -1 THEN smart_187raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_188raw' AS metric, CASE WHEN smart_188raw > -1 THEN smart_188raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_189raw' AS metric, CASE WHEN smart_189raw > -1 THEN smart_189raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_192raw' AS metric, CASE WHEN smart_192raw > -1 THEN smart_192raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_193raw' AS metric, CASE WHEN smart_193raw > -1 THEN smart_193raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_194raw' AS metric, CASE WHEN smart_194raw > -1 THEN smart_194raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_198raw' AS metric, CASE WHEN smart_198raw > -1 THEN smart_198raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_199raw' AS metric, CASE WHEN smart_199raw > -1 THEN smart_199raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_240raw' AS metric, CASE WHEN smart_240raw > -1 THEN smart_240raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_241raw' AS metric, CASE WHEN smart_241raw > -1 THEN smart_241raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_242raw' AS metric, CASE WHEN smart_242raw > -1 THEN smart_242raw END AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_1_normalized' AS metric, smart_1_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_3_normalized' AS metric, smart_3_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_7_normalized' AS metric, smart_7_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_10_normalized' AS metric, smart_10_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_187_normalized' AS metric, smart_187_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_188_normalized' AS metric, smart_188_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_189_normalized' AS metric, smart_189_normalized AS value FROM sided
  UNION ALL SELECT manufacturer, model, side, 'smart_195_normalized' AS metric, smart_195_normalized AS value FROM sided
),
counts AS (SELECT manufacturer, model, metric, side, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
healthy AS (SELECT manufacturer, model, metric, sum(n) AS n_healthy FROM counts WHERE side = -1 GROUP BY ALL),
won AS (
  SELECT f.manufacturer, f.model, f.metric, f.side,
    sum(CASE WHEN f.value > h.value THEN f.n * h.n WHEN f.value = h.value THEN f.n * h.n / 2 ELSE 0 END) AS won
  FROM counts f JOIN counts h ON h.side = -1 AND f.side >= 0 AND (f.manufacturer, f.model, f.metric) = (h.manufacturer, h.model, h.metric) GROUP BY ALL
),
failing AS (SELECT manufacturer, model, metric, side, sum(n) AS n_failing FROM counts WHERE side >= 0 GROUP BY ALL),
wanted AS (
  SELECT DISTINCT manufacturer, model, metric, CAST(d AS INTEGER) AS side
  FROM clean, (SELECT unnest(['smart_1raw', 'smart_5raw', 'smart_7raw', 'smart_9raw', 'smart_184raw', 'smart_187raw', 'smart_188raw', 'smart_189raw', 'smart_192raw', 'smart_193raw', 'smart_194raw', 'smart_198raw', 'smart_199raw', 'smart_240raw', 'smart_241raw', 'smart_242raw', 'smart_1_normalized', 'smart_3_normalized', 'smart_7_normalized', 'smart_10_normalized', 'smart_187_normalized', 'smart_188_normalized', 'smart_189_normalized', 'smart_195_normalized']) AS metric), range(61) r(d)
)
SELECT manufacturer, model, metric, side AS days_before, CAST(coalesce(n_failing, 0) AS BIGINT) AS n_failing,
  CAST(coalesce(n_healthy, 0) AS BIGINT) AS n_healthy, won / (n_failing * n_healthy) AS auc
FROM wanted LEFT JOIN healthy USING (manufacturer, model, metric) LEFT JOIN failing USING (manufacturer, model, metric, side)
  LEFT JOIN won USING (manufacturer, model, metric, side)

WITH proven AS (
  SELECT manufacturer, model, serial_number,
    min(try_strptime(dt, '%Y%m%d')::DATE - CAST(CASE WHEN smart_9raw >= 0 AND NOT isnan(smart_9raw) THEN floor(smart_9raw / 24) ELSE 0 END AS INTEGER)) AS day
  FROM disk_smart_log WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL GROUP BY ALL
), known AS (
  SELECT manufacturer, model, serial_number, min(dt_first) AS day FROM disk_first_seen GROUP BY ALL
)
SELECT manufacturer, model, serial_number, least(k.day, p.day) AS dt_first, k.day AS dt_before,
  CASE WHEN k.day IS NULL THEN 'added' WHEN p.day < k.day THEN 'moved' ELSE 'kept' END AS change
FROM proven p FULL JOIN known k USING (manufacturer, model, serial_number)

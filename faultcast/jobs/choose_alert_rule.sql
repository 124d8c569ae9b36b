WITH factors AS (SELECT unnest([0.25, 0.5, 1, 2, 4])::DOUBLE AS factor),
rules AS (SELECT factor, CAST(m AS INTEGER) AS min_votes FROM factors, range(1, 15) r(m)),
thresholds AS (SELECT list(threshold ORDER BY model_idx) AS t FROM ensemble_manifest),
s AS (SELECT DISTINCT * FROM disk_scores),
voted AS (
  SELECT factor, manufacturer, model, serial_number, dt,
    coalesce(CAST(p_0 >= factor * t[1] AS INTEGER), 0) + coalesce(CAST(p_1 >= factor * t[2] AS INTEGER), 0) + coalesce(CAST(p_2 >= factor * t[3] AS INTEGER), 0) + coalesce(CAST(p_3 >= factor * t[4] AS INTEGER), 0) + coalesce(CAST(p_4 >= factor * t[5] AS INTEGER), 0) + coalesce(CAST(p_5 >= factor * t[6] AS INTEGER), 0) + coalesce(CAST(p_6 >= factor * t[7] AS INTEGER), 0) + coalesce(CAST(p_7 >= factor * t[8] AS INTEGER), 0) + coalesce(CAST(p_8 >= factor * t[9] AS INTEGER), 0) + coalesce(CAST(p_9 >= factor * t[10] AS INTEGER), 0) + coalesce(CAST(p_10 >= factor * t[11] AS INTEGER), 0) + coalesce(CAST(p_11 >= factor * t[12] AS INTEGER), 0) + coalesce(CAST(p_12 >= factor * t[13] AS INTEGER), 0) + coalesce(CAST(p_13 >= factor * t[14] AS INTEGER), 0) AS votes
  FROM s, factors, thresholds
),
ff AS (
  SELECT manufacturer, model, serial_number, try_strptime(fault_time, '%Y-%m-%d')::DATE AS fault_time
  FROM fault_tags
  WHERE try_strptime(fault_time, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY manufacturer, model, serial_number ORDER BY src_order) = 1
),
alerts AS (SELECT r.min_votes, v.* FROM voted v JOIN rules r ON r.factor = v.factor AND v.votes >= r.min_votes),
per_disk AS (
  SELECT factor, min_votes, a.manufacturer, a.model, a.serial_number, count(*) AS n_alerts,
    max(CASE WHEN datediff('day', a.dt, f.fault_time) BETWEEN 0 AND 30 THEN 1 ELSE 0 END) AS hit,
    bool_or(coalesce(f.fault_time BETWEEN DATE '2021-07-01' AND DATE '2021-08-11', false)) AS faulted
  FROM alerts a LEFT JOIN ff f USING (manufacturer, model, serial_number) GROUP BY ALL
),
faulted AS (
  SELECT count(*) AS n_faulted FROM ff f WHERE f.fault_time BETWEEN DATE '2021-07-01' AND DATE '2021-08-11'
    AND EXISTS (SELECT 1 FROM s WHERE s.manufacturer = f.manufacturer AND s.model = f.model AND s.serial_number = f.serial_number)
),
n AS (
  SELECT factor, min_votes, coalesce(sum(n_alerts), 0) AS n_alerts, count(serial_number) AS n_alerted, coalesce(sum(hit), 0) AS n_hit,
    any_value(n_faulted) AS n_faulted, coalesce(count_if(faulted AND hit = 1), 0) AS n_caught
  FROM rules LEFT JOIN per_disk USING (factor, min_votes), faulted GROUP BY ALL
),
pr AS (
  SELECT *, CASE WHEN n_alerted > 0 THEN n_hit / n_alerted END AS precision, CASE WHEN n_faulted > 0 THEN n_caught / n_faulted END AS recall FROM n
)
SELECT factor, min_votes, CAST(n_alerts AS BIGINT) AS n_alerts, CAST(n_alerted AS BIGINT) AS n_alerted, CAST(n_hit AS BIGINT) AS n_hit,
  CAST(n_faulted AS BIGINT) AS n_faulted, CAST(n_caught AS BIGINT) AS n_caught, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr

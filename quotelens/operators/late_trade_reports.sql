WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(transact_time, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(transact_time, '%Y%m%d-%H:%M:%S') END AS executed
  FROM trade_reports
)
SELECT DISTINCT trade_report_id, CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, trade_date, transact_time, previously_reported,
  CAST(floor(epoch(received_at) - epoch(executed)) AS BIGINT) AS delay_seconds
FROM p WHERE executed IS NOT NULL AND floor(epoch(received_at) - epoch(executed)) > 3600

WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT t.trade_report_id, t.trader_id, t.entity_id, t.security_id, t.last_qty, t.last_px, t.trade_date, t.side, t.order_id,
  CAST(t.received_at AS TIMESTAMP) AS received_at,
  CAST((SELECT count(*) FROM trade_reports a WHERE a.trade_report_id = t.trade_report_id) AS BIGINT) AS copies,
  EXISTS (SELECT 1 FROM trade_reports a WHERE a.trade_report_id = t.trade_report_id AND a.previously_reported = 'Y') AS resent
FROM t

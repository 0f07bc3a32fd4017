WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT trade_report_id, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side
FROM t WHERE trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND trade_date <= DATE '2026-06-30'

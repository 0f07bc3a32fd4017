WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT security_id AS instrument_id,
  CAST(coalesce(avg(last_px) FILTER (WHERE trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND trade_date <= DATE '2026-06-30'), 0.0) AS DOUBLE) AS instrument_avg_price_week
FROM t GROUP BY security_id

WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT trader_id, CAST(count(*) AS BIGINT) AS trades, CAST(sum(last_qty) AS BIGINT) AS volume,
  CAST(count(DISTINCT entity_id) AS BIGINT) AS entities, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM t WHERE trader_id NOT IN (SELECT trader_id FROM counterparties WHERE trader_id IS NOT NULL)
GROUP BY trader_id

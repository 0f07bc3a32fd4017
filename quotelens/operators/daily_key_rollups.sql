WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT entity_id, security_id AS instrument_id, trade_date,
  CAST(count(*) AS BIGINT) AS trades,
  CAST(sum(last_qty) AS BIGINT) AS volume,
  CAST(sum(last_qty) FILTER (WHERE side = 1) AS BIGINT) AS buy_volume,
  CAST(sum(last_qty) FILTER (WHERE side = 2) AS BIGINT) AS sell_volume,
  CAST(count(last_px) AS BIGINT) AS priced_trades,
  CAST(sum(last_px) AS DOUBLE) AS price_sum
FROM t GROUP BY entity_id, security_id, trade_date

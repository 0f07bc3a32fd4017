WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT security_id AS instrument_id, trade_date,
  CAST(count(*) AS BIGINT) AS trades,
  CAST(sum(last_qty) AS BIGINT) AS volume,
  CAST(coalesce(sum(last_qty) FILTER (WHERE side = 1), 0) AS BIGINT) AS buy_volume,
  CAST(coalesce(sum(last_qty) FILTER (WHERE side = 2), 0) AS BIGINT) AS sell_volume,
  avg(last_px) AS avg_price, min(last_px) AS min_price, max(last_px) AS max_price,
  CAST(count(DISTINCT entity_id) AS BIGINT) AS entities
FROM t GROUP BY security_id, trade_date

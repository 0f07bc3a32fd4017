WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
),
v AS (
  SELECT security_id AS instrument_id, entity_id, CAST(sum(last_qty) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades
  FROM t WHERE trade_date >= DATE '2026-06-30' - INTERVAL 1 MONTH AND trade_date <= DATE '2026-06-30' GROUP BY security_id, entity_id
)
SELECT instrument_id, CAST(rank AS INTEGER) AS rank, entity_id, volume, trades FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY volume DESC, entity_id ASC) AS rank FROM v
) WHERE rank <= 10

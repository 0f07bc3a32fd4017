WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT entity_id, security_id AS instrument_id,
  CAST(coalesce(sum(last_qty) FILTER (WHERE trade_date >= date_trunc('year', DATE '2026-06-30') AND trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS pair_volume_ytd
FROM t GROUP BY entity_id, security_id

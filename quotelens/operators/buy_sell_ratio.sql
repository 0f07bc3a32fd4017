WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
),
v AS (
  SELECT entity_id, security_id AS instrument_id,
    CAST(sum(last_qty) FILTER (WHERE side = 1 AND trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND trade_date <= DATE '2026-06-30') AS BIGINT) AS buy_volume_week,
    CAST(sum(last_qty) FILTER (WHERE side = 2 AND trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND trade_date <= DATE '2026-06-30') AS BIGINT) AS sell_volume_week,
    CAST(sum(last_qty) FILTER (WHERE side = 1 AND trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND trade_date <= DATE '2026-06-30') AS BIGINT) AS buy_volume_month,
    CAST(sum(last_qty) FILTER (WHERE side = 2 AND trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND trade_date <= DATE '2026-06-30') AS BIGINT) AS sell_volume_month
  FROM t GROUP BY entity_id, security_id
)
SELECT entity_id, instrument_id,
  buy_volume_week, sell_volume_week,
  CASE WHEN buy_volume_week IS NULL AND sell_volume_week IS NULL THEN '-1'
       WHEN buy_volume_week IS NULL THEN '0'
       WHEN sell_volume_week IS NULL THEN 'Infinity'
       WHEN sell_volume_week = 0 THEN CASE WHEN buy_volume_week > 0 THEN 'Infinity' WHEN buy_volume_week < 0 THEN '-Infinity' ELSE 'NaN' END
       ELSE CAST(CAST(buy_volume_week AS DOUBLE) / CAST(sell_volume_week AS DOUBLE) AS VARCHAR) END AS buy_sell_ratio_week,
  buy_volume_month, sell_volume_month,
  CASE WHEN buy_volume_month IS NULL AND sell_volume_month IS NULL THEN '-1'
       WHEN buy_volume_month IS NULL THEN '0'
       WHEN sell_volume_month IS NULL THEN 'Infinity'
       WHEN sell_volume_month = 0 THEN CASE WHEN buy_volume_month > 0 THEN 'Infinity' WHEN buy_volume_month < 0 THEN '-Infinity' ELSE 'NaN' END
       ELSE CAST(CAST(buy_volume_month AS DOUBLE) / CAST(sell_volume_month AS DOUBLE) AS VARCHAR) END AS buy_sell_ratio_month
FROM v

WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
),
r AS (SELECT DISTINCT entity_id, security_id AS instrument_id FROM t)
SELECT DATE '2026-06-30' AS as_of, r.entity_id, r.instrument_id,
  pair_trades_today, pair_trades_week, pair_trades_year, pair_volume_ytd, instrument_avg_price_week,
  instrument_volume_month, entity_volume_week, entity_volume_month, entity_volume_year,
  pair_volume_week, pair_volume_month, pair_volume_year,
  CASE WHEN bw IS NULL AND sw IS NULL THEN '-1'
       WHEN bw IS NULL THEN '0'
       WHEN sw IS NULL THEN 'Infinity'
       WHEN sw = 0 THEN CASE WHEN bw > 0 THEN 'Infinity' WHEN bw < 0 THEN '-Infinity' ELSE 'NaN' END
       ELSE CAST(CAST(bw AS DOUBLE) / CAST(sw AS DOUBLE) AS VARCHAR) END AS buy_sell_ratio_week,
  CASE WHEN bm IS NULL AND sm IS NULL THEN '-1'
       WHEN bm IS NULL THEN '0'
       WHEN sm IS NULL THEN 'Infinity'
       WHEN sm = 0 THEN CASE WHEN bm > 0 THEN 'Infinity' WHEN bm < 0 THEN '-Infinity' ELSE 'NaN' END
       ELSE CAST(CAST(bm AS DOUBLE) / CAST(sm AS DOUBLE) AS VARCHAR) END AS buy_sell_ratio_month
FROM (
  SELECT r.entity_id, r.instrument_id,
    CAST((SELECT count(*) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date = DATE '2026-06-30') AS BIGINT) AS pair_trades_today,
    CAST((SELECT count(*) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND t.trade_date <= DATE '2026-06-30') AS BIGINT) AS pair_trades_week,
    CAST((SELECT count(*) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 12 MONTH AND t.trade_date <= DATE '2026-06-30') AS BIGINT) AS pair_trades_year,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date >= date_trunc('year', DATE '2026-06-30') AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS pair_volume_ytd,
    CAST(coalesce((SELECT avg(last_px) FROM t WHERE t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND t.trade_date <= DATE '2026-06-30'), 0.0) AS DOUBLE) AS instrument_avg_price_week,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.security_id = r.instrument_id AND t.trade_date >= DATE '2026-06-30' - INTERVAL 1 MONTH AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS instrument_volume_month,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.trade_date >= DATE '2026-06-30' - INTERVAL 7 DAY AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS entity_volume_week,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.trade_date >= DATE '2026-06-30' - INTERVAL 1 MONTH AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS entity_volume_month,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.trade_date >= DATE '2026-06-30' - INTERVAL 12 MONTH AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS entity_volume_year,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS pair_volume_week,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS pair_volume_month,
    CAST(coalesce((SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 12 MONTH AND t.trade_date <= DATE '2026-06-30'), 0) AS BIGINT) AS pair_volume_year,
    (SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND t.trade_date <= DATE '2026-06-30' AND t.side = 1) AS bw,
    (SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 7 DAY AND t.trade_date <= DATE '2026-06-30' AND t.side = 2) AS sw,
    (SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND t.trade_date <= DATE '2026-06-30' AND t.side = 1) AS bm,
    (SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND t.trade_date <= DATE '2026-06-30' AND t.side = 2) AS sm
  FROM r
) r

WITH m AS (
  SELECT log_partition, log_offset, received_at, message,
         regexp_replace(message, '^\s+|\s+$', '', 'g') AS t
  FROM rfq_messages
), f AS (
  SELECT *,
    t <> '' AS nonblank,
    t LIKE '{%}' AS braced,
    -- the last occurrence of each key wins: greedy prefix, then key, colon, value
    regexp_extract(t, '.*[{,]\s*[''"]?id[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_id,
    regexp_extract(t, '.*[{,]\s*[''"]?traderId[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_trader,
    regexp_extract(t, '.*[{,]\s*[''"]?entityId[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_entity,
    regexp_extract(t, '.*[{,]\s*[''"]?instrumentId[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_instr,
    regexp_extract(t, '.*[{,]\s*[''"]?qty[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_qty,
    regexp_extract(t, '.*[{,]\s*[''"]?price[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_price,
    regexp_extract(t, '.*[{,]\s*[''"]?side[''"]?\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS v_side
  FROM m
), u AS (
  SELECT *,
    CASE WHEN v_id = '' OR v_id = 'null' THEN NULL WHEN v_id[1] IN ('''', '"') THEN v_id[2:-2] ELSE v_id END AS s_id,
    CASE WHEN v_trader = '' OR v_trader = 'null' THEN NULL WHEN v_trader[1] IN ('''', '"') THEN v_trader[2:-2] ELSE v_trader END AS s_trader,
    CASE WHEN v_entity = '' OR v_entity = 'null' THEN NULL WHEN v_entity[1] IN ('''', '"') THEN v_entity[2:-2] ELSE v_entity END AS s_entity,
    CASE WHEN v_instr = '' OR v_instr = 'null' THEN NULL WHEN v_instr[1] IN ('''', '"') THEN v_instr[2:-2] ELSE v_instr END AS s_instr,
    CASE WHEN v_qty = '' OR v_qty = 'null' THEN NULL WHEN v_qty[1] IN ('''', '"') THEN v_qty[2:-2] ELSE v_qty END AS s_qty,
    CASE WHEN v_price = '' OR v_price = 'null' THEN NULL WHEN v_price[1] IN ('''', '"') THEN v_price[2:-2] ELSE v_price END AS s_price,
    CASE WHEN v_side = '' OR v_side = 'null' THEN NULL WHEN v_side[1] IN ('''', '"') THEN v_side[2:-2] ELSE v_side END AS s_side
  FROM f
), p AS (
  SELECT log_partition, log_offset, received_at, message,
    nonblank, braced,
    s_id AS request_id,
    CASE WHEN regexp_full_match(s_trader, '-?[0-9]+') THEN TRY_CAST(s_trader AS BIGINT) END AS trader_id,
    CASE WHEN regexp_full_match(s_entity, '-?[0-9]+') THEN TRY_CAST(s_entity AS BIGINT) END AS entity_id,
    NULLIF(upper(regexp_replace(s_instr, '^\s+|\s+$', '', 'g')), '') AS instrument_id,
    CASE WHEN regexp_full_match(s_qty, '-?[0-9]+') THEN TRY_CAST(s_qty AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(s_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(s_price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(s_side, '-?[0-9]+') THEN TRY_CAST(s_side AS BIGINT) END AS side,
    CAST(timezone('UTC', received_at) AS DATE) AS request_date
  FROM u
),
r AS (
  SELECT DISTINCT log_partition, log_offset, received_at, request_id, trader_id, entity_id, instrument_id, qty, price, side, request_date
FROM p
WHERE nonblank AND braced AND trader_id IS NOT NULL AND entity_id IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL
),
t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
),
pairs AS (SELECT t.trader_id FROM t JOIN r ON t.order_id = CASE WHEN regexp_full_match(r.request_id, '-?[0-9]+') THEN TRY_CAST(r.request_id AS BIGINT) END),
sr AS (
  SELECT r.trader_id,
    100.0 * CAST((SELECT count(*) FROM pairs WHERE pairs.trader_id = r.trader_id) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS strike_rate
  FROM r GROUP BY r.trader_id
),
e AS (
  SELECT r.log_partition, r.log_offset, r.request_id, r.trader_id, r.entity_id, r.instrument_id, r.qty, r.price, r.side,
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
    (SELECT sum(last_qty) FROM t WHERE t.entity_id = r.entity_id AND t.security_id = r.instrument_id AND t.trade_date > DATE '2026-06-30' - INTERVAL 1 MONTH AND t.trade_date <= DATE '2026-06-30' AND t.side = 2) AS sm,
    sr.strike_rate
  FROM r JOIN sr ON sr.trader_id = r.trader_id
)
SELECT log_partition, log_offset, request_id, trader_id, entity_id, instrument_id, qty, price, side,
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
       ELSE CAST(CAST(bm AS DOUBLE) / CAST(sm AS DOUBLE) AS VARCHAR) END AS buy_sell_ratio_month,
  strike_rate
FROM e

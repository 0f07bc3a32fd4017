WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
),
prices AS (SELECT security_id, trade_date, sum(last_px) AS total, count(last_px) AS priced FROM t GROUP BY ALL),
later AS (
  SELECT d.security_id, d.trade_date, sum(p.total) / sum(p.priced) AS later_price
  FROM prices d JOIN prices p ON p.security_id = d.security_id AND p.trade_date > d.trade_date AND p.trade_date <= d.trade_date + 7
  GROUP BY ALL HAVING sum(p.priced) > 0
)
SELECT entity_id, side, count(*) AS trades, CAST(sum(last_qty) AS BIGINT) AS volume,
  sum(last_qty * last_px) AS traded_value, sum(last_qty * later_price) AS later_value,
  sum(last_qty * later_price) / nullif(sum(last_qty * last_px), 0) AS price_move
FROM t JOIN later USING (security_id, trade_date)
WHERE side IN (1, 2) AND last_px IS NOT NULL
GROUP BY entity_id, side

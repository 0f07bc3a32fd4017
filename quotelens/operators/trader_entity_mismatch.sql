WITH t AS (
  -- one row per trade report id: the earliest-received copy
  SELECT * FROM trade_reports
  QUALIFY row_number() OVER (PARTITION BY trade_report_id ORDER BY received_at, trader_id, entity_id, security_id, order_id, last_qty, last_px, trade_date, side) = 1
)
SELECT t.trader_id, t.entity_id, CAST(count(*) AS BIGINT) AS trades, CAST(sum(t.last_qty) AS BIGINT) AS volume,
  CAST((SELECT count(DISTINCT c.legal_entity_id) FROM counterparties c WHERE c.trader_id = t.trader_id) AS BIGINT) AS master_entities,
  max(t.trade_date) AS last_trade_date
FROM t
WHERE EXISTS (SELECT 1 FROM counterparties c WHERE c.trader_id = t.trader_id)
  AND NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.trader_id = t.trader_id AND c.legal_entity_id = t.entity_id)
GROUP BY t.trader_id, t.entity_id

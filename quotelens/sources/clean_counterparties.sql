WITH c AS (
  SELECT trader_id, legal_entity_id,
         regexp_replace(trader_name, '^\s+|\s+$', '', 'g') AS tn,
         regexp_replace(legal_entity_name, '^\s+|\s+$', '', 'g') AS en
  FROM counterparties
), tn AS (
  SELECT trader_id, tn FROM (
    SELECT trader_id, tn, row_number() OVER (PARTITION BY trader_id ORDER BY count(*) DESC, tn COLLATE "binary" ASC) AS k
    FROM c WHERE tn IS NOT NULL GROUP BY trader_id, tn) WHERE k = 1
), en AS (
  SELECT legal_entity_id, en FROM (
    SELECT legal_entity_id, en, row_number() OVER (PARTITION BY legal_entity_id ORDER BY count(*) DESC, en COLLATE "binary" ASC) AS k
    FROM c WHERE en IS NOT NULL GROUP BY legal_entity_id, en) WHERE k = 1
), pairs AS (SELECT DISTINCT trader_id, legal_entity_id FROM c)
SELECT p.trader_id, p.legal_entity_id, tn.tn AS trader_name, en.en AS legal_entity_name,
  CAST((SELECT count(DISTINCT q.legal_entity_id) FROM pairs q WHERE q.trader_id = p.trader_id) AS BIGINT) AS entity_count
FROM pairs p LEFT JOIN tn ON tn.trader_id = p.trader_id LEFT JOIN en ON en.legal_entity_id = p.legal_entity_id

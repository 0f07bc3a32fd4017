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
)
SELECT CAST(rank AS INTEGER) AS rank, log_partition, log_offset, CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, request_id, trader_id, instrument_id FROM (
  SELECT *, row_number() OVER (ORDER BY received_at DESC, log_partition DESC, log_offset DESC) AS rank FROM r
) WHERE rank <= 5

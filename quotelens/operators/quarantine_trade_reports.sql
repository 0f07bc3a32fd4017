SELECT trade_report_id, trader_id, entity_id, security_id, last_qty, last_px, trade_date, transact_time, side, order_id, currency,
  CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at,
  CASE WHEN side IS NULL OR side NOT IN (1, 2) THEN 'bad_side'
       WHEN last_qty IS NULL OR last_qty <= 0 THEN 'bad_qty'
       WHEN last_px IS NULL THEN 'missing_price'
       WHEN currency IS NULL OR NOT regexp_full_match(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '[A-Z]{3}') THEN 'bad_currency'
       WHEN NOT regexp_full_match(transact_time, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}') OR try_strptime(transact_time, '%Y%m%d-%H:%M:%S') IS NULL THEN 'bad_time'
  END AS reject_reason
FROM trade_reports

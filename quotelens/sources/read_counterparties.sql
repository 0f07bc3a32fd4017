SELECT trader_id, legal_entity_id FROM counterparties

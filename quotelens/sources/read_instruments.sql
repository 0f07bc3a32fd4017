SELECT isin, CAST(ref_price AS DOUBLE) AS price FROM instruments
WHERE regexp_full_match(ref_price, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')

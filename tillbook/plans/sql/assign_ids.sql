-- assign_ids: DuckDB statement of the result, after the published-tables steps.
SELECT 'customer' AS table_name, id FROM lc WHERE raw_key IS NULL
UNION ALL SELECT 'product', id FROM lp WHERE raw_key IS NULL
UNION ALL SELECT 'order', id FROM lo WHERE raw_key IS NULL

-- check_primary_key: DuckDB statement of the result, after the published-tables steps.
SELECT 'city' AS table_name, CAST(zip AS VARCHAR) AS key_text, count(*) AS rows FROM lcity GROUP BY zip HAVING count(*) > 1
UNION ALL SELECT 'customer', CAST(id AS VARCHAR), count(*) FROM lc WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'product', CAST(id AS VARCHAR), count(*) FROM lp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order', CAST(id AS VARCHAR), count(*) FROM lo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1

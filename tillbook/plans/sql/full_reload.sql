-- full_reload: DuckDB statement of the result, after the published-tables steps.
SELECT 'city' AS table_name, count(*) AS row_count FROM city
UNION ALL SELECT 'customer', count(*) FROM customer UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'order', count(*) FROM p_order UNION ALL SELECT 'orderline', count(*) FROM orderline
UNION ALL SELECT 'price_history', 0

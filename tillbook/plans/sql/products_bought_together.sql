-- products_bought_together: DuckDB statement of the result, after the published-tables steps.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM orderline a JOIN orderline b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 5

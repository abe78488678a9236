-- inactive_customers: DuckDB statement of the result, after the published-tables steps.
SELECT id AS customer_id, email, zip FROM customer
WHERE id NOT IN (SELECT customer_id FROM p_order WHERE customer_id IS NOT NULL)

-- duplicate_customer_emails: DuckDB statement of the result, after the published-tables steps.
SELECT email, list_sort(list(DISTINCT id)) AS customer_ids, count(DISTINCT id) AS customers FROM (
  SELECT lower(trim(email, ' ')) AS email, id FROM customer WHERE email IS NOT NULL) GROUP BY email HAVING count(DISTINCT id) > 1

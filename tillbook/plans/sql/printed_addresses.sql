-- printed_addresses: DuckDB statement of the result, after the published-tables steps.
SELECT c.id AS customer_id,
  CASE WHEN c.address2 IS NULL OR trim(c.address2, ' ') = '' THEN c.address1 ELSE c.address1 || ' #' || c.address2 END AS printed_address_1,
  ci.city || ', ' || ci.state || '   ' || lpad(CAST(c.zip AS VARCHAR), 5, '0') AS printed_address_2
FROM customer c JOIN city ci ON ci.zip = c.zip

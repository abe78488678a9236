-- customer_age_bands: DuckDB statement of the result, after the published-tables steps.
WITH aged AS (SELECT id,
  CASE WHEN birthdate IS NULL OR birthdate > DATE '2025-01-01' THEN NULL ELSE date_sub('year', birthdate, DATE '2025-01-01') END AS age
  FROM customer), banded AS (SELECT id, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25'
  WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band FROM aged),
per AS (SELECT customer_id, count(*) AS orders, sum(revenue) AS revenue FROM order_figs WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT band, count(*) AS customers, CAST(coalesce(sum(per.orders), 0) AS BIGINT) AS orders,
  CAST(sum(per.revenue) AS DECIMAL(38,2)) AS revenue FROM banded LEFT JOIN per ON per.customer_id = banded.id GROUP BY band

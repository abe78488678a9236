-- monthly_cohort_retention: DuckDB statement of the result, after the published-tables steps.
WITH act AS (SELECT DISTINCT o.customer_id, CAST(date_trunc('month', o.datePlaced) AS DATE) AS month
  FROM p_order o WHERE o.datePlaced IS NOT NULL AND o.customer_id IN (SELECT id FROM customer)),
first AS (SELECT customer_id, min(month) AS cohort FROM act GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT f.cohort, CAST((year(a.month) - year(f.cohort)) * 12 + month(a.month) - month(f.cohort) AS INTEGER) AS months_since,
  count(*) AS active, s.cohort_size FROM act a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort GROUP BY ALL

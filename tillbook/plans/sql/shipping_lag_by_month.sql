-- shipping_lag_by_month: DuckDB statement of the result, after the published-tables steps.
WITH lags AS (SELECT CAST(date_trunc('month', datePlaced) AS DATE) AS month,
  CAST(dateShipped - datePlaced AS INTEGER) AS lag FROM p_order WHERE datePlaced IS NOT NULL AND dateShipped IS NOT NULL),
ranked AS (SELECT month, lag, count(*) OVER (PARTITION BY month ORDER BY lag RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
  count(*) OVER (PARTITION BY month) AS tot FROM lags WHERE lag >= 0)
SELECT s.month, s.shipped_orders, s.negative_lag, s.mean_days,
  (SELECT CAST(min(lag) AS INTEGER) FROM ranked r WHERE r.month = s.month AND r.cum >= 0.5 * r.tot) AS p50_days,
  (SELECT CAST(min(lag) AS INTEGER) FROM ranked r WHERE r.month = s.month AND r.cum >= 0.9 * r.tot) AS p90_days
FROM (SELECT month, count(*) FILTER (WHERE lag >= 0) AS shipped_orders, count(*) FILTER (WHERE lag < 0) AS negative_lag,
  avg(lag) FILTER (WHERE lag >= 0) AS mean_days FROM lags GROUP BY month) s

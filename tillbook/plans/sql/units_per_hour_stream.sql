-- units_per_hour_stream: DuckDB statement of the result, after the published-tables steps.
WITH f AS (SELECT DISTINCT ON (seq) * FROM orderline_changes),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM f)
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
  count(*) AS changes, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM m
WHERE op = 'insert' AND NOT (before IS NOT NULL AND epoch_us(ts) < epoch_us(before) - 86400000000)
GROUP BY 1

-- late_changes: DuckDB statement of the result, after the published-tables steps.
WITH f AS (SELECT DISTINCT ON (seq) 'orderline_changes' AS feed, seq, ts FROM orderline_changes
  UNION ALL SELECT DISTINCT ON (seq) 'price_updates', seq, ts FROM price_updates),
m AS (SELECT feed, seq, ts, max(ts) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM f)
SELECT feed, seq, ts, CAST(floor((epoch_us(before) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds FROM m
WHERE epoch_us(before) - epoch_us(ts) > 3600000000

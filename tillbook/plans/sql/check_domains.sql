-- check_domains: DuckDB statement of the result, after the published-tables steps.
SELECT table_name, rule, raw_key, count(*) AS rows FROM dom GROUP BY ALL

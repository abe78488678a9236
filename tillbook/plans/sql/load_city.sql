-- load_city: DuckDB statement of the result, after the published-tables steps.
SELECT zip, city, state FROM lcity

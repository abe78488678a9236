-- csv_column_list: DuckDB statement of the result, after the published-tables steps.
SELECT * FROM raw_products

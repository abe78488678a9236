-- load_with_quarantine: DuckDB statement of the result, after the published-tables steps.
SELECT table_name, key_text, rule, rows FROM quarantine

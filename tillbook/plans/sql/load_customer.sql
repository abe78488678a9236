-- load_customer: DuckDB statement of the result, after the published-tables steps.
SELECT id, firstName, lastName, email, address1, address2, phone, birthdate, zip FROM lc

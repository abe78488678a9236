-- unparsed_dates: DuckDB statement of the result, after the published-tables steps.
SELECT source, value, count(*) AS rows FROM (
  SELECT 'customers.BD' AS source, rtrim(BD, chr(13)) AS value FROM raw_customers
  UNION ALL SELECT 'orders.Ordered', rtrim(Ordered, chr(13)) FROM raw_orders
  UNION ALL SELECT 'orders.Shipped', rtrim(Shipped, chr(13)) FROM raw_orders) v
WHERE value IS NOT NULL AND value <> '' AND value NOT IN ('0000-00-00', '00/00/0000') AND (CASE WHEN value IN ('0000-00-00', '00/00/0000') THEN NULL WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN (CASE WHEN CAST(split_part(value, '-', 1) AS INTEGER) >= 1 AND CAST(split_part(value, '-', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(value, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(value, '-', 3) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(value, '-', 1) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(value, '-', 2) AS INTEGER))), 1))) THEN make_date(CAST(split_part(value, '-', 1) AS INTEGER), CAST(split_part(value, '-', 2) AS INTEGER), CAST(split_part(value, '-', 3) AS INTEGER)) END) WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN (CASE WHEN CAST(split_part(value, '/', 3) AS INTEGER) >= 1 AND CAST(split_part(value, '/', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(value, '/', 2) AS INTEGER) >= 1 AND CAST(split_part(value, '/', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(value, '/', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(value, '/', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(value, '/', 3) AS INTEGER), CAST(split_part(value, '/', 1) AS INTEGER), CAST(split_part(value, '/', 2) AS INTEGER)) END) WHEN regexp_full_match(value, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN (CASE WHEN CAST(split_part(value, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(value, '-', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(value, '-', 2) AS INTEGER) >= 1 AND CAST(split_part(value, '-', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(value, '-', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(value, '-', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(value, '-', 3) AS INTEGER), CAST(split_part(value, '-', 1) AS INTEGER), CAST(split_part(value, '-', 2) AS INTEGER)) END) END) IS NULL
GROUP BY source, value

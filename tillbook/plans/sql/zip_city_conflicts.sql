-- zip_city_conflicts: DuckDB statement of the result, after the published-tables steps.
SELECT zip, city, state, count(*) AS customers FROM lc WHERE zip IS NOT NULL
  AND zip IN (SELECT zip FROM lcity GROUP BY zip HAVING count(*) > 1) GROUP BY zip, city, state

-- Expected result of duplicate_count, for DuckDB over the source tables registered as views.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows FROM order_lines

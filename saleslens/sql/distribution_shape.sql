-- Expected result of distribution_shape, for DuckDB over the source tables registered as views.
WITH v AS (SELECT CAST(Customer_Age AS DOUBLE) AS x FROM order_lines WHERE Customer_Age IS NOT NULL),
s AS (SELECT avg(x) AS mu, count(*) AS n FROM v),
mo AS (SELECT avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4 FROM v, s)
SELECT CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM mo

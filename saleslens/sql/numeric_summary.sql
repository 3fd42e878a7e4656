-- Expected result of numeric_summary, for DuckDB over the source tables registered as views.
SELECT CAST(count(Customer_Age) AS BIGINT) AS count, avg(Customer_Age)::DOUBLE AS mean, stddev_samp(Customer_Age)::DOUBLE AS stddev,
  min(Customer_Age) AS min, quantile_disc(Customer_Age, 0.25) AS q1, quantile_disc(Customer_Age, 0.5) AS median,
  quantile_disc(Customer_Age, 0.75) AS q3, max(Customer_Age) AS max FROM order_lines

-- Expected result of standardize_payment, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, CASE lower(trim(Payment_Method, ' ')) WHEN 'debitcard' THEN 'Debit Card' WHEN 'credit card' THEN 'Credit Card' WHEN 'paypal' THEN 'PayPal'
  WHEN 'bank transfer' THEN 'Bank Transfer' WHEN 'apple pay' THEN 'Apple Pay' WHEN 'cash' THEN 'Cash' WHEN 'other' THEN 'Other' ELSE CASE WHEN (lower(trim(Payment_Method, ' '))) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(lower(trim(Payment_Method, ' ')), ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END AS Payment_Method FROM d

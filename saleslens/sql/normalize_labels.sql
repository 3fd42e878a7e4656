-- Expected result of normalize_labels, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, CASE lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')) WHEN 'debitcard' THEN 'Debit Card' WHEN 'paypal' THEN 'PayPal' WHEN 'upi' THEN 'UPI' ELSE CASE WHEN (lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' '))) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')), ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END AS Payment_Method FROM d

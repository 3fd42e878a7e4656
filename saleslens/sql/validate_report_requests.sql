-- Expected result of validate_report_requests, for DuckDB over the source tables registered as views.
WITH r AS (SELECT *,
  start_month IS NOT NULL AND start_month <> '' AS sp, end_month IS NOT NULL AND end_month <> '' AS ep,
  coalesce(regexp_full_match(start_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS sok, coalesce(regexp_full_match(end_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS eok
  FROM report_requests)
SELECT request_id, dataset,
  CASE WHEN dataset NOT IN ('kpis','monthly','categories','subcategories','regional','channels','segments','demographics','payments','products','fulfillment') THEN 'unknown_dataset'
       WHEN sp AND NOT sok THEN 'bad_start' WHEN ep AND NOT eok THEN 'bad_end' WHEN sp AND ep AND start_month > end_month THEN 'start_after_end' ELSE 'ok' END AS status,
  CASE WHEN sp AND sok THEN start_month END AS start_month, CASE WHEN ep AND eok THEN end_month END AS end_month,
  nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS category, nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '') AS channel
FROM r

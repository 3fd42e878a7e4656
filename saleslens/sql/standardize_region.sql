-- Expected result of standardize_region, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, CASE WHEN (CASE WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Nrw' THEN 'North Rhine-Westphalia' WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'North East' THEN 'Northeast' ELSE CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(CASE WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Nrw' THEN 'North Rhine-Westphalia' WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'North East' THEN 'Northeast' ELSE CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS Region FROM d

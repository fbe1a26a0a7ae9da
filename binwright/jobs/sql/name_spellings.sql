-- Clean names that some row spells differently.
WITH written AS (
  SELECT 'seed' AS column_name, seed AS name FROM raw_runs UNION ALL SELECT 'bin_name', bin_name FROM raw_runs
), cleaned AS (
  SELECT *, normalized(name) AS clean_name
  FROM written
)
SELECT column_name, clean_name, list_sort(list_distinct(list(name))) AS spellings, count(*) AS row_count,
       count(*) FILTER (name IS DISTINCT FROM clean_name) AS changed_rows
FROM cleaned
GROUP BY ALL
HAVING changed_rows > 0

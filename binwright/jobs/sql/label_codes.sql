-- Each clean name's position among the names of its column.
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY clean_name) - 1 AS code
FROM (SELECT 'seed' AS column_name, seed AS clean_name FROM clean_numeric_runs
      UNION SELECT 'bin_name', bin_name FROM clean_numeric_runs)

-- The number and share of raw rows that fail each check.
WITH counted (check_name, column_name, n) AS (
  SELECT 'duplicate_rows', '*', count(*) - (SELECT count(*) FROM repaired_runs) FROM raw_runs
  UNION ALL SELECT 'out_of_range', 'coverage_before', count(*) FROM raw_runs WHERE coverage_before NOT BETWEEN 0 AND 1
  UNION ALL SELECT 'out_of_range', 'coverage_after', count(*) FROM raw_runs WHERE coverage_after NOT BETWEEN 0 AND 1
  UNION ALL SELECT 'negative', 'bin_weight', count(*) FROM raw_runs WHERE bin_weight < 0
  UNION ALL SELECT 'negative', 'hits', count(*) FROM raw_runs WHERE hits < 0
  UNION ALL SELECT 'not_positive', 'times_executed', count(*) FROM raw_runs WHERE times_executed <= 0
  UNION ALL SELECT 'above_executions', 'hits', count(*) FROM raw_runs WHERE hits > times_executed
  UNION ALL SELECT 'missing', 'seed', count(*) FROM raw_runs WHERE seed IS NULL
  UNION ALL SELECT 'missing', 'bin_name', count(*) FROM raw_runs WHERE bin_name IS NULL
  UNION ALL SELECT 'missing', 'hits', count(*) FROM raw_runs WHERE hits IS NULL
  UNION ALL SELECT 'missing', 'total', count(*) FROM raw_runs WHERE total IS NULL
  UNION ALL SELECT 'missing', 'coverage_before', count(*) FROM raw_runs WHERE coverage_before IS NULL
  UNION ALL SELECT 'missing', 'coverage_after', count(*) FROM raw_runs WHERE coverage_after IS NULL
  UNION ALL SELECT 'missing', 'bin_weight', count(*) FROM raw_runs WHERE bin_weight IS NULL
  UNION ALL SELECT 'missing', 'times_executed', count(*) FROM raw_runs WHERE times_executed IS NULL
)
SELECT check_name, column_name, 'warning' AS severity, n,
       floor(100 * n / (SELECT count(*) FROM raw_runs) * 1e1 + 0.500000001) / 1e1 AS pct
FROM counted
WHERE n > 0
UNION ALL SELECT 'empty', '*', 'fatal', 0, NULL WHERE NOT EXISTS (SELECT 1 FROM raw_runs)

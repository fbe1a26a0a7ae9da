-- The distinct runs with their measures in range and their gaps still open.
SELECT * REPLACE (
    least(CASE WHEN hits < 0 THEN 0 ELSE hits END,
          CASE WHEN times_executed < 1 THEN 1 ELSE times_executed END) AS hits,
    CASE WHEN coverage_before < 0 THEN 0 WHEN coverage_before > 1 THEN 1 ELSE coverage_before END AS coverage_before,
    CASE WHEN coverage_after < 0 THEN 0 WHEN coverage_after > 1 THEN 1 ELSE coverage_after END AS coverage_after,
    CASE WHEN bin_weight < 0 THEN 0 ELSE bin_weight END AS bin_weight,
    CASE WHEN times_executed < 1 THEN 1 ELSE times_executed END AS times_executed)
FROM (SELECT DISTINCT * FROM raw_runs)

-- What each cleaning rule changes.
SELECT (SELECT count(*) FROM raw_runs) AS raw_rows,
       (SELECT count(*) FROM raw_runs) - count(*) AS duplicates_dropped,
       count(*) FILTER (coverage_before < 0 OR coverage_before > 1) AS before_clamped,
       count(*) FILTER (coverage_after < 0 OR coverage_after > 1) AS after_clamped,
       count(*) FILTER (bin_weight < 0) AS weights_fixed,
       count(*) FILTER (hits > times_executed AND hits > 1) AS hits_capped,
       count(*) AS clean_rows
FROM (SELECT DISTINCT * FROM raw_runs)

-- The bins that would be under-covered at each threshold.
SELECT pct::INT AS threshold_pct, count(bin_name) AS low_bins, coalesce(sum(record_count), 0)::BIGINT AS low_runs,
       count(bin_name) / (SELECT nullif(count(*), 0) FROM bin_report) AS bin_share,
       coalesce(sum(avg_bin_weight), 0) / (SELECT nullif(sum(avg_bin_weight), 0) FROM bin_report) AS weight_share
FROM generate_series(5, 100, 5) AS thresholds (pct)
LEFT JOIN bin_report ON round(avg_coverage_before, 9) < pct / 100
GROUP BY pct

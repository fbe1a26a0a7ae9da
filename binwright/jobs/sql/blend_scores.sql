-- Every seed scored on every bin by brute force, with the 0.7 and 0.3 blend.
SELECT b.bin_name, s.seed,
       0.7 * s.avg_improvement + 0.3 * coalesce(seedbin_avg_improvement, 0) AS predicted_improvement,
       CASE WHEN predicted_improvement IS NOT NULL
            THEN least(greatest(avg_coverage_before + predicted_improvement, 0), 1) END AS predicted_coverage_after,
       predicted_improvement * avg_bin_weight AS weighted_score,
       1 - 0.05 / (1 + ln(1 + run_count)) AS confidence_score,
       seedbin_count IS NOT NULL AS tried_before
FROM bin_report b
CROSS JOIN seed_report s
LEFT JOIN pair_features p ON p.seed = s.seed AND p.bin_name = b.bin_name

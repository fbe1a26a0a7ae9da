-- By brute force, the five most reliable strong seeds that each under-covered bin has not tried.
SELECT bin_name,
       row_number() OVER (PARTITION BY bin_name ORDER BY round(weighted_reliability, 9) DESC, seed)::INT AS rank,
       seed, avg_coverage_before, s.avg_improvement, weighted_reliability
FROM bin_report CROSS JOIN seed_report s ANTI JOIN pair_features USING (seed, bin_name)
WHERE round(avg_coverage_before, 9) < 0.6 AND run_count >= 3 AND round(s.avg_improvement, 9) > 0.05
QUALIFY rank <= 5

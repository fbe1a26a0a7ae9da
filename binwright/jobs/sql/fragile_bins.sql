-- The bins that exactly one seed improves strongly over three or more runs.
WITH proven AS (
  SELECT * FROM pair_features
  WHERE seedbin_count >= 3 AND round(seedbin_avg_improvement, 9) > 0.05
  QUALIFY count(*) OVER (PARTITION BY bin_name) = 1
)
SELECT p.bin_name, p.seed, p.seedbin_avg_improvement AS seed_improvement,
       max(o.seedbin_avg_improvement) FILTER (o.seed != p.seed) AS fallback_improvement, count(*) AS seeds_tried,
       avg_coverage_before, avg_weighted_priority
FROM proven p JOIN pair_features o ON o.bin_name = p.bin_name JOIN bin_report b ON b.bin_name = p.bin_name
GROUP BY ALL

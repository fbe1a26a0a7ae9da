-- The record of each priority bin.
WITH advice AS (
  SELECT bin_name, list({
           seed: seed,
           predicted_improvement: floor(predicted_improvement * 1e4 + 0.500001) / 1e4,
           predicted_coverage_after: floor(predicted_coverage_after * 1e4 + 0.500001) / 1e4,
           weighted_score: floor(weighted_score * 1e4 + 0.500001) / 1e4,
           confidence_score: floor(confidence_score * 1e4 + 0.500001) / 1e4,
           rank: rank} ORDER BY rank) AS recommendations
  FROM recommend_all_bins
  GROUP BY bin_name
)
SELECT rank AS target_order, bin_name,
       floor(bin_weight * 1e4 + 0.500001) / 1e4 AS bin_weight,
       floor(coverage_before * 1e4 + 0.500001) / 1e4 AS coverage_before,
       floor(coverage_gap * 1e4 + 0.500001) / 1e4 AS coverage_gap,
       weighted_priority,
       floor(hits * 1e2 + 0.50000001) / 1e2 AS avg_hits,
       floor(times_executed * 1e2 + 0.50000001) / 1e2 AS avg_times_executed,
       floor(hit_rate_consistency * 1e4 + 0.500001) / 1e4 AS hit_rate_consistency,
       seed AS best_historical_seed,
       floor(historical_improvement * 1e4 + 0.500001) / 1e4 AS historical_improvement,
       recommendations,
       coalesce(recommendations[1].predicted_coverage_after,
                floor(coverage_before * 1e4 + 0.500001) / 1e4) AS simulated_coverage_after,
       floor(coalesce(recommendations[1].predicted_coverage_after * times_executed, hits) * 1e1 + 0.500000001) / 1e1
           AS simulated_new_hits
FROM priority_bins
JOIN bin_profile USING (bin_name)
JOIN best_historical_seed USING (bin_name)
JOIN advice USING (bin_name)

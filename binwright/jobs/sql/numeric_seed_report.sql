-- The compact report of the sweep history under the 0.7 and 0.3 blend.
WITH runs AS (
  SELECT *, coverage_after - coverage_before AS gain FROM clean_numeric_runs
), bins AS (
  SELECT bin_name, avg(coverage_before) AS coverage, avg(bin_weight) AS weight,
         avg((1 - coverage_before) * bin_weight) AS priority,
         floor((1 - coverage) * weight * 1e4 + 0.500001) / 1e4 AS profile_priority,
         row_number() OVER (ORDER BY round(priority, 9) DESC, bin_name) AS rank
  FROM runs GROUP BY bin_name QUALIFY rank <= 10
), seeds AS (
  SELECT seed, avg(gain) AS seed_gain, count(*) AS run_count,
         avg(gain * bin_weight) / (coalesce(stddev_samp(gain), 0) + 1e-9) AS reliability
  FROM runs GROUP BY seed
), best AS (
  SELECT *, 0.7 * seed_gain + 0.3 * coalesce(pair_gain, 0) AS prediction
  FROM bins CROSS JOIN seeds
  LEFT JOIN (SELECT seed, bin_name, avg(gain) AS pair_gain FROM runs GROUP BY ALL) USING (seed, bin_name)
  QUALIFY row_number() OVER (PARTITION BY bin_name ORDER BY round(prediction * weight, 9) DESC, seed) = 1
)
SELECT (SELECT {avg_coverage_before: floor(avg(coverage_before) * 1e4 + 0.500001) / 1e4,
                avg_coverage_after: floor(avg(coverage_after) * 1e4 + 0.500001) / 1e4,
                avg_improvement: floor(avg(gain) * 1e4 + 0.500001) / 1e4}
        FROM runs) AS summary,
       (SELECT list({bin_name: bin_name,
                     coverage_before: floor(coverage * 1e4 + 0.500001) / 1e4,
                     coverage_gap: floor((1 - coverage) * 1e4 + 0.500001) / 1e4,
                     bin_weight: floor(weight * 1e4 + 0.500001) / 1e4,
                     weighted_priority: floor(priority * 1e4 + 0.500001) / 1e4} ORDER BY rank)
        FROM bins WHERE rank <= 3) AS priority_bins,
       (SELECT list({bin_name: bin_name,
                     coverage_before: floor(coverage * 1e4 + 0.500001) / 1e4,
                     weighted_priority: profile_priority,
                     recommended_seed: seed,
                     predicted_improvement: floor(prediction * 1e4 + 0.500001) / 1e4,
                     predicted_coverage_after:
                       CASE WHEN prediction IS NOT NULL
                            THEN floor(least(greatest(coverage + prediction, 0), 1) * 1e4 + 0.500001) / 1e4 END,
                     confidence: 'High'} ORDER BY rank)
        FROM best WHERE rank <= 3) AS recommendations,
       (SELECT coalesce(list({seed: seed, avg_improvement: floor(seed_gain * 1e4 + 0.500001) / 1e4}
                             ORDER BY round(reliability, 9) DESC, seed)[:2], [])
        FROM seeds WHERE run_count >= 3) AS top_seeds,
       (SELECT {bin: bin_name, seed: seed, expected_gain: floor(prediction * 1e4 + 0.500001) / 1e4}
        FROM best ORDER BY profile_priority DESC, rank LIMIT 1) AS next_best_action

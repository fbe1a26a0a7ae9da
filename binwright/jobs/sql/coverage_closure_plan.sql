-- The proven seeds of each under-covered bin, up to the first that brings it to 0.60.
WITH steps AS (
  SELECT bin_name, row_number() OVER by_gain::INT AS step, seed, seedbin_avg_improvement AS gain,
         least(avg_coverage_before + sum(seedbin_avg_improvement) OVER by_gain, 1) AS projected_coverage
  FROM bin_report JOIN pair_features USING (bin_name)
  WHERE round(avg_coverage_before, 9) < 0.6 AND round(seedbin_avg_improvement, 9) > 0
  WINDOW by_gain AS (PARTITION BY bin_name ORDER BY round(seedbin_avg_improvement, 9) DESC, seed)
)
SELECT *, round(projected_coverage, 9) >= 0.6 AS reached
FROM steps
QUALIFY count(*) FILTER (reached) OVER (PARTITION BY bin_name ORDER BY step) <= 1

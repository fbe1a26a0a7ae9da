-- Pairs with three or more runs that lose coverage on average.
WITH losing AS (
  SELECT seed, bin_name, count(*) AS run_count, count(*) FILTER (round(improvement, 9) < 0) AS losing_runs,
         avg(improvement) AS avg_improvement, min(improvement) AS worst_improvement,
         avg(weighted_improvement) AS avg_weighted_imp
  FROM run_metrics
  GROUP BY ALL
  HAVING run_count >= 3 AND round(avg_improvement, 9) < 0
)
SELECT *, (SELECT avg(improvement) FROM run_metrics r
           WHERE r.seed = losing.seed AND r.bin_name != losing.bin_name) AS elsewhere_improvement
FROM losing

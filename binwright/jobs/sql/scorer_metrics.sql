-- The errors of the 0.7 and 0.3 blend, per bin and overall.
WITH scored AS (
  SELECT bin_name, improvement,
         0.7 * avg(improvement) OVER (PARTITION BY seed)
           + 0.3 * avg(improvement) OVER (PARTITION BY seed, bin_name) - improvement AS error
  FROM run_metrics
)
SELECT grain, bin_name, count(*) AS run_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       if(var_pop(improvement) * count(*) < 1e-12, NULL, 1 - avg(error * error) / var_pop(improvement)) AS r2
FROM (SELECT 'bin' AS grain, * FROM scored UNION ALL SELECT 'all', '*', improvement, error FROM scored)
GROUP BY ALL

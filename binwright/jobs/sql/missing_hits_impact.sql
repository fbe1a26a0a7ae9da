-- Each bin's hits with missing ones taken as full hits, and filled with medians.
WITH floored AS (
  SELECT bin_name,
         CASE WHEN hits < 0 THEN 0 ELSE hits END AS hits,
         CASE WHEN times_executed < 1 THEN 1 ELSE times_executed END AS executions
  FROM (SELECT DISTINCT * FROM raw_runs)
), capped AS (
  SELECT *, least(hits, executions) AS assumed, CASE WHEN hits > executions THEN executions ELSE hits END AS reported
  FROM floored
), filled AS (
  SELECT normalized(bin_name) AS name,
         hits IS NULL AS missing,
         coalesce(assumed, CASE WHEN bin_name IS NOT NULL THEN median(assumed) OVER bin END,
                  median(assumed) OVER ()) AS assumed,
         coalesce(reported, CASE WHEN bin_name IS NOT NULL THEN median(reported) OVER bin END,
                  median(reported) OVER ()) AS reported,
         coalesce(executions, CASE WHEN bin_name IS NOT NULL THEN median(executions) OVER bin END,
                  median(executions) OVER ()) AS executions
  FROM capped
  WINDOW bin AS (PARTITION BY bin_name)
)
SELECT name AS bin_name, count(*) AS run_count, count(*) FILTER (missing) AS missing_hits,
       avg(if(assumed > executions, 1, assumed / executions)) AS default_hit_rate,
       avg(if(reported > executions, 1, reported / executions)) AS filled_hit_rate,
       sum(assumed) AS default_total_hits, sum(reported) AS filled_total_hits
FROM filled
GROUP BY name

-- The population stability index of each measure between the history and the feed.
WITH sides AS (
  SELECT true AS past, hits, total, coverage_before, coverage_after, bin_weight, times_executed,
         coverage_after - coverage_before AS improvement
  FROM repaired_runs
  UNION ALL
  SELECT false, hits, total, coverage_before, coverage_after, bin_weight, times_executed, improvement FROM tidy_feed
), bands AS (
  SELECT column_name,
         floor(round(if(column_name IN ('coverage_before', 'coverage_after', 'improvement'),
                        amount * 20, log2(1 + greatest(amount, 0))), 9)) AS band,
         count(*) FILTER (past) AS earlier, count(*) FILTER (NOT past) AS newer
  FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (past)) INTO NAME column_name VALUE amount)
  GROUP BY ALL
), shares AS (
  SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY column_name) AS p,
         (newer + 0.5) / sum(newer + 0.5) OVER (PARTITION BY column_name) AS q
  FROM bands
)
SELECT column_name, sum(earlier)::BIGINT AS history_values, sum(newer)::BIGINT AS feed_values,
       sum((q - p) * ln(q / p)) AS stability_index,
       CASE WHEN least(history_values, feed_values) = 0 THEN 'unmeasured'
            WHEN stability_index < 0.1 THEN 'stable'
            WHEN stability_index < 0.25 THEN 'drifting'
            ELSE 'shifted' END AS status
FROM shares
GROUP BY column_name

-- Each seed's stretches of runs with no pause longer than 30 minutes.
WITH paused AS (
  SELECT *, epoch_us(finished_at) - epoch_us(lag(finished_at) OVER (PARTITION BY seed ORDER BY finished_at)) AS pause
  FROM tidy_feed
  WHERE finished_at IS NOT NULL
), launched AS (
  SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY seed ORDER BY finished_at) AS launch FROM paused
)
SELECT seed, min(finished_at) AS first_finish, max(finished_at) AS last_finish, count(*) AS run_count,
       count(DISTINCT bin_name) AS bin_count, coalesce(sum(times_executed), 0) AS executions,
       coalesce(sum(improvement * bin_weight), 0) AS weighted_gain
FROM launched
GROUP BY seed, launch

-- The reliability of each seed with three or more fully measured runs in the feed.
SELECT seed, count(*) AS run_count, avg(improvement) AS avg_improvement, stddev_samp(improvement) AS std_improvement,
       avg(improvement * bin_weight) AS avg_weighted_imp,
       avg_weighted_imp / (std_improvement + 1e-9) AS weighted_reliability,
       round(avg_improvement, 9) > 0.05 AS is_strong
FROM tidy_feed
WHERE improvement IS NOT NULL AND bin_weight IS NOT NULL
GROUP BY seed
HAVING count(*) >= 3

-- Each bin's best past seed against the other seeds, on the feed.
SELECT h.bin_name, h.seed, historical_improvement,
       count(improvement) FILTER (f.seed = h.seed) AS seed_runs,
       avg(improvement) FILTER (f.seed = h.seed) AS seed_improvement,
       count(improvement) FILTER (f.seed != h.seed) AS other_runs,
       avg(improvement) FILTER (f.seed != h.seed) AS other_improvement,
       round(seed_improvement, 9) > round(other_improvement, 9) AS still_better
FROM best_historical_seed h LEFT JOIN tidy_feed f ON f.bin_name = h.bin_name
GROUP BY h.bin_name, h.seed, historical_improvement

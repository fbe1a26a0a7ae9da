-- Seeds that gain more than 0.05 on average.
SELECT seed, avg_improvement, run_count, count(*) OVER () AS strong_seed_count
FROM seed_report
WHERE round(avg_improvement, 9) > 0.05

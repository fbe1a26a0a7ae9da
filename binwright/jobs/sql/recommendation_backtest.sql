-- By rank, the expected and observed gain of the newer runs that followed a recommendation.
WITH measured AS (
  SELECT *, avg(improvement) OVER (PARTITION BY bin_name) AS bin_gain FROM tidy_feed WHERE improvement IS NOT NULL
)
SELECT rank, count(DISTINCT r.bin_name) AS bins_run, count(*) AS run_count,
       avg(r.predicted_improvement) AS predicted_improvement, avg(improvement) AS observed_improvement,
       avg(improvement - bin_gain) AS lift
FROM recommend_all_bins r JOIN measured m ON m.bin_name = r.bin_name AND m.seed = r.seed
GROUP BY rank

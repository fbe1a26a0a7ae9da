-- The seed with the highest mean improvement on each bin.
SELECT bin_name, seed, seedbin_avg_improvement AS historical_improvement, seedbin_count AS run_count,
       count(*) OVER (PARTITION BY bin_name) AS seeds_tried
FROM pair_features
QUALIFY row_number() OVER (PARTITION BY bin_name ORDER BY round(seedbin_avg_improvement, 9) DESC, seed) = 1

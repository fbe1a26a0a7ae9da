-- The seeds that another seed beats on every bin they ran on.
SELECT p.seed, sum(seedbin_count)::BIGINT AS run_count, count(*) AS bins_covered,
       sum(seedbin_avg_exec * seedbin_count) AS total_exec,
       min(historical_improvement - seedbin_avg_improvement) AS smallest_shortfall
FROM pair_features p JOIN best_historical_seed b ON b.bin_name = p.bin_name
GROUP BY p.seed
HAVING bool_and(round(seedbin_avg_improvement, 9) < round(historical_improvement, 9))

-- The model features of every seed on every priority bin.
SELECT t.bin_name, s.seed, seed_encoded, bin_name_encoded, t.* EXCLUDE (bin_name),
       b.* EXCLUDE (bin_name, bin_avg_improvement, bin_name_encoded), s.* EXCLUDE (seed, seed_encoded),
       if(seedbin_count > 0, seedbin_avg_improvement, 0) AS seedbin_avg_improvement,
       coalesce(seedbin_count, 0) AS seedbin_count,
       coalesce(seedbin_avg_hits, t.hits) AS seedbin_avg_hits,
       coalesce(seedbin_avg_exec, t.times_executed) AS seedbin_avg_exec,
       if(seedbin_count > 0, seedbin_weighted_imp, 0) AS seedbin_weighted_imp
FROM bin_profile t
JOIN bin_features b ON b.bin_name = t.bin_name
CROSS JOIN seed_features s
LEFT JOIN pair_features p ON p.seed = s.seed AND p.bin_name = t.bin_name
WHERE t.bin_name IN (SELECT bin_name FROM priority_bins)

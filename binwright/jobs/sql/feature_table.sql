-- Each clean run with the statistics of its bin, its seed and its pair.
SELECT r.*, b.* EXCLUDE (bin_name, bin_name_encoded), s.* EXCLUDE (seed, seed_encoded), p.* EXCLUDE (seed, bin_name),
       seed_encoded, bin_name_encoded
FROM run_metrics r
JOIN bin_features b ON b.bin_name = r.bin_name
JOIN seed_features s ON s.seed = r.seed
JOIN pair_features p ON p.seed = r.seed AND p.bin_name = r.bin_name

-- By brute force, the seeds with five or more bins and a Jaccard similarity of at least 0.8.
WITH members AS (
  SELECT seed, bin_name, count(*) OVER (PARTITION BY seed) AS bins FROM pair_features QUALIFY bins >= 5
)
SELECT a.seed AS seed_a, b.seed AS seed_b, a.bins AS bins_a, b.bins AS bins_b, count(*) AS shared_bins,
       count(*) / (a.bins + b.bins - count(*)) AS jaccard
FROM members a JOIN members b ON a.bin_name = b.bin_name AND a.seed < b.seed
GROUP BY a.seed, b.seed, a.bins, b.bins
HAVING 5 * count(*) >= 4 * (a.bins + b.bins - count(*))

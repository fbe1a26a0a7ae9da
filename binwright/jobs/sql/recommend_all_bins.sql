-- The five highest blend scores of every bin.
SELECT bin_name, row_number() OVER (PARTITION BY bin_name ORDER BY round(weighted_score, 9) DESC, seed)::INT AS rank,
       * EXCLUDE (bin_name)
FROM blend_scores
QUALIFY rank <= 5

-- The fifty pairs with the highest mean improvement.
SELECT row_number() OVER (ORDER BY round(seedbin_avg_improvement, 9) DESC, seed, bin_name)::INT AS rank,
       seed, bin_name, seedbin_avg_improvement AS improvement
FROM pair_features
QUALIFY rank <= 50

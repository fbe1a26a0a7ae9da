-- The blend scores on the priority bins, with a confidence band.
SELECT * EXCLUDE (tried_before),
       CASE WHEN round(confidence_score, 4) > 0.8 THEN 'High'
            WHEN round(confidence_score, 4) > 0.5 THEN 'Medium'
            ELSE 'Low' END AS confidence
FROM blend_scores
WHERE bin_name IN (SELECT bin_name FROM priority_bins)

-- The ten most reliable seeds with at least three runs.
SELECT row_number() OVER (ORDER BY round(weighted_reliability, 9) DESC, seed)::INT AS rank, *
FROM seed_report
WHERE run_count >= 3
QUALIFY rank <= 10

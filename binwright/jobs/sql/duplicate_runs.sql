-- Raw rows that occur more than once.
SELECT *, count(*) AS copies FROM raw_runs GROUP BY ALL HAVING count(*) > 1

-- Each bin's coverage in the history and in the feed.
WITH past AS (SELECT bin_name, count(*) AS runs, avg(coverage_before) AS coverage FROM clean_runs GROUP BY ALL),
     newer AS (SELECT bin_name, count(*) AS runs, avg(coverage_before) AS coverage FROM tidy_feed GROUP BY ALL)
SELECT bin_name, coalesce(past.runs, 0) AS history_runs, coalesce(newer.runs, 0) AS feed_runs,
       past.coverage AS history_coverage, newer.coverage AS feed_coverage,
       CASE WHEN past.runs IS NULL THEN 'new'
            WHEN newer.runs IS NULL THEN 'idle'
            WHEN past.coverage + newer.coverage IS NULL THEN 'unmeasured'
            WHEN round(past.coverage, 9) < 0.6 AND round(newer.coverage, 9) >= 0.6 THEN 'closed'
            WHEN round(past.coverage, 9) >= 0.6 AND round(newer.coverage, 9) < 0.6 THEN 'reopened'
            WHEN round(newer.coverage, 9) < 0.6 THEN 'still_low'
            ELSE 'still_covered' END AS status
FROM past FULL JOIN newer USING (bin_name)

-- Each bin's filled, corrected and intact runs.
WITH marked AS (
  SELECT *,
         normalized(bin_name) AS name,
         hits + total + coverage_before + coverage_after + bin_weight + times_executed IS NULL AS filled,
         coalesce(coverage_before NOT BETWEEN 0 AND 1 OR coverage_after NOT BETWEEN 0 AND 1 OR bin_weight < 0
                  OR hits < 0 OR times_executed < 1 OR hits > times_executed, false) AS corrected,
         NOT filled AND NOT corrected AS intact
  FROM (SELECT *, count(*) AS copies FROM raw_runs GROUP BY ALL)
)
SELECT name AS bin_name, sum(copies)::BIGINT AS raw_rows, count(*) AS run_count,
       count(*) FILTER (filled) AS filled_runs, count(*) FILTER (corrected) AS corrected_runs,
       avg(intact::INT) AS intact_share, avg(coverage_before) FILTER (intact) AS intact_coverage,
       sum(hits) FILTER (intact) / sum(times_executed) FILTER (intact) AS intact_hit_rate
FROM marked
GROUP BY name

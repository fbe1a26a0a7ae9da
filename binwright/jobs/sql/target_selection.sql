-- Each request's targets and whether they are selected, capped or unknown.
WITH listed AS (
  SELECT request_id, unnest(target_bins) AS name, generate_subscripts(target_bins, 1) AS place FROM report_requests
), wanted AS (
  SELECT request_id, rank AS place, bin_name, 'priority' AS chosen_by
  FROM report_requests JOIN priority_bins ON target_bins IS NULL
  UNION ALL
  SELECT request_id,
         row_number() OVER (PARTITION BY request_id ORDER BY round(avg_coverage_before, 9), bin_name) AS place,
         bin_name, 'low_coverage'
  FROM report_requests
  JOIN bin_report ON round(avg_coverage_before, 9) < if(NOT isnan(threshold), threshold, 0.6)
  WHERE len(target_bins) = 0
  QUALIFY place <= 10
  UNION ALL
  SELECT request_id, min(place),
         normalized(name),
         'listed'
  FROM listed
  GROUP BY ALL
)
SELECT request_id, row_number() OVER in_order::INT AS target_order, bin_name, chosen_by,
       CASE WHEN record_count IS NULL THEN 'unknown'
            WHEN count(record_count) OVER in_order <= coalesce(max_bins_output, 10) THEN 'selected'
            ELSE 'capped' END AS status
FROM wanted JOIN report_requests USING (request_id) LEFT JOIN bin_report USING (bin_name)
WINDOW in_order AS (PARTITION BY request_id ORDER BY place)

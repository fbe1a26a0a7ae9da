-- Coverage of the whole design and of every prefix of a dotted bin name.
WITH scoped AS (
  SELECT *, string_split(bin_name, '.') AS parts, unnest(range(len(string_split(bin_name, '.'))))::INT AS depth
  FROM bin_report
)
SELECT depth, coalesce(array_to_string(parts[:depth], '.'), '') AS scope_name,
       count(*) AS bin_count, sum(record_count)::BIGINT AS run_count,
       count(*) FILTER (round(avg_coverage_before, 9) < 0.6) AS low_bins,
       sum(avg_coverage_before * avg_bin_weight) / nullif(sum(avg_bin_weight), 0) AS weighted_coverage,
       sum(avg_weighted_priority) AS total_priority,
       first(bin_name ORDER BY round(avg_weighted_priority, 9) DESC, bin_name) AS worst_bin
FROM scoped
GROUP BY ALL

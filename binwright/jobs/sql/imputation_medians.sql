-- The bin and overall median of every measure.
WITH cells AS (
  SELECT bin_name, column_name, value
  FROM repaired_runs UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (hits, total, coverage_before, coverage_after, bin_weight, times_executed))
), overall AS (
  SELECT column_name, median(value) AS global_median FROM cells GROUP BY ALL
)
SELECT bin_name, column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
       median(value) AS bin_median, global_median, coalesce(median(value), global_median) AS fill_value
FROM cells JOIN overall USING (column_name)
WHERE bin_name IS NOT NULL
GROUP BY bin_name, column_name, global_median

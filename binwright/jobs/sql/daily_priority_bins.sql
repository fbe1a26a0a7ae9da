-- Each day's ten priority bins, with their rank on the day before.
WITH daily AS (
  SELECT make_timestamp(epoch_us(finished_at))::DATE AS run_day, bin_name, count(*) AS run_count,
         avg((1 - coverage_before) * bin_weight) AS avg_weighted_priority
  FROM tidy_feed
  WHERE finished_at IS NOT NULL AND coverage_before IS NOT NULL AND bin_weight IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_day ORDER BY round(avg_weighted_priority, 9) DESC, bin_name) AS rank
  FROM daily
)
SELECT d.run_day, d.rank::INT AS rank, d.bin_name, d.run_count, d.avg_weighted_priority, p.rank AS previous_rank
FROM ranked d LEFT JOIN ranked p ON p.bin_name = d.bin_name AND p.run_day = d.run_day - 1
WHERE d.rank <= 10

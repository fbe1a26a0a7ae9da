-- Each run of the feed with its day and the checks that it fails.
SELECT run_id, make_timestamp(epoch_us(coalesce(finished_at, received_at)))::DATE AS run_day,
       * EXCLUDE (run_id, deliveries),
       list_sort(list_distinct([
         CASE WHEN coverage_before < 0 OR coverage_before > 1 THEN 'out_of_range:coverage_before' END,
         CASE WHEN coverage_after < 0 OR coverage_after > 1 THEN 'out_of_range:coverage_after' END,
         CASE WHEN bin_weight < 0 THEN 'negative:bin_weight' END,
         CASE WHEN hits < 0 THEN 'negative:hits' END,
         CASE WHEN times_executed <= 0 THEN 'not_positive:times_executed' END,
         CASE WHEN hits > times_executed THEN 'above_executions:hits' END,
         CASE WHEN seed IS NULL THEN 'missing:seed' END,
         CASE WHEN bin_name IS NULL THEN 'missing:bin_name' END,
         CASE WHEN hits IS NULL THEN 'missing:hits' END,
         CASE WHEN total IS NULL THEN 'missing:total' END,
         CASE WHEN coverage_before IS NULL THEN 'missing:coverage_before' END,
         CASE WHEN coverage_after IS NULL THEN 'missing:coverage_after' END,
         CASE WHEN bin_weight IS NULL THEN 'missing:bin_weight' END,
         CASE WHEN times_executed IS NULL THEN 'missing:times_executed' END])) AS findings
FROM raw_feed

-- Pair statistics over the whole feed at once.
SELECT seed, bin_name, avg(improvement) AS seedbin_avg_improvement, count(*) AS seedbin_count,
       avg(hits) AS seedbin_avg_hits, avg(times_executed) AS seedbin_avg_exec,
       avg(improvement * bin_weight) AS seedbin_weighted_imp,
       make_timestamp(epoch_us(min(received_at)))::DATE AS first_day,
       make_timestamp(epoch_us(max(received_at)))::DATE AS last_day
FROM tidy_feed
GROUP BY ALL

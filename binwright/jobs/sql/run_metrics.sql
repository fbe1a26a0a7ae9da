-- Each clean run with its derived metrics.
SELECT *,
       coverage_after - coverage_before AS improvement,
       1 - coverage_before AS coverage_gap,
       coverage_gap * bin_weight AS weighted_priority,
       if(hits > times_executed, 1, hits / times_executed) AS hit_rate_computed,
       1 - abs(coverage_before - hit_rate_computed) AS hit_rate_consistency,
       improvement / times_executed AS execution_efficiency,
       if(coverage_before > 0, improvement / coverage_before, 0) AS relative_gain,
       improvement * bin_weight AS weighted_improvement,
       if(hits > if(total < 1, 1, total), 1, hits / if(total < 1, 1, total)) AS total_hit_rate
FROM clean_runs

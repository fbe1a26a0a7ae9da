-- Each seed's mean improvement on the priority bins.
SELECT seed, (count(DISTINCT rank) FILTER (improvement IS NOT NULL))::INT AS bins_tried,
       avg(improvement) FILTER (rank = 1) AS bin_1,
       avg(improvement) FILTER (rank = 2) AS bin_2,
       avg(improvement) FILTER (rank = 3) AS bin_3,
       avg(improvement) FILTER (rank = 4) AS bin_4,
       avg(improvement) FILTER (rank = 5) AS bin_5,
       avg(improvement) FILTER (rank = 6) AS bin_6,
       avg(improvement) FILTER (rank = 7) AS bin_7,
       avg(improvement) FILTER (rank = 8) AS bin_8,
       avg(improvement) FILTER (rank = 9) AS bin_9,
       avg(improvement) FILTER (rank = 10) AS bin_10
FROM run_metrics JOIN priority_bins USING (bin_name)
GROUP BY seed

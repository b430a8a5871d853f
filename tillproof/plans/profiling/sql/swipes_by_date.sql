SELECT report_date, count(*) AS records, sum(swipe_count)::BIGINT AS total_swipes
FROM read_swipes
GROUP BY report_date

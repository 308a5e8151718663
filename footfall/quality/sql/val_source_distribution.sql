SELECT traffic_source_type, count(*) AS session_count,
    floor(10000 * count(*) / (SELECT count(*) FROM session_rows) + 0.5) / 100 AS pct_of_total
FROM session_rows GROUP BY traffic_source_type

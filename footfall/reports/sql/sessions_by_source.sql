SELECT traffic_source_type, count(*) AS sessions,
    rank() OVER (ORDER BY count(*) DESC)::INTEGER AS volume_rank
FROM distinct_sessions GROUP BY traffic_source_type

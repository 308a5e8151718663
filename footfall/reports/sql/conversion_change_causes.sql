WITH cells AS (
    SELECT month_start, traffic_source_type, count(*) AS n, 100 * avg(sales) AS rate
    FROM visits GROUP BY ALL
),
months AS (SELECT month_start, count(*) AS n, 100 * avg(sales) AS rate FROM visits GROUP BY ALL),
pairs AS (
    SELECT DISTINCT m.month_start, p.month_start AS earlier, traffic_source_type,
        m.n AS all_now, p.n AS all_before, (m.rate + p.rate) / 2 AS shop_rate
    FROM months m
    JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start
    JOIN cells c ON c.month_start IN (m.month_start, p.month_start)
)
SELECT x.month_start, x.traffic_source_type,
    coalesce(a.n, 0) AS sessions, coalesce(b.n, 0) AS previous_sessions,
    (sessions / all_now - previous_sessions / all_before)
        * (list_avg([a.rate, b.rate]) - shop_rate) AS mix_points,
    (sessions / all_now + previous_sessions / all_before) / 2
        * coalesce(a.rate - b.rate, 0) AS rate_points
FROM pairs x
LEFT JOIN cells a ON (a.month_start, a.traffic_source_type) = (x.month_start, x.traffic_source_type)
LEFT JOIN cells b ON (b.month_start, b.traffic_source_type) = (x.earlier, x.traffic_source_type)

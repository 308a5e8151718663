WITH pages AS (
    SELECT month_start, landing_url, count(*) AS n, count(*) FILTER (sales > 0) AS x
    FROM visits GROUP BY ALL
)
SELECT * EXCLUDE p, coalesce(abs(z_score) >= 1.96, false) AS significant FROM (
    SELECT month_start, l.landing_url AS lander_url,
        l.n AS lander_sessions, l.x AS lander_converted,
        h.n AS home_sessions, h.x AS home_converted, (l.x + h.x) / (l.n + h.n) AS p,
        (l.x / l.n - h.x / h.n) / nullif(sqrt(p * (1 - p) * (1 / l.n + 1 / h.n)), 0) AS z_score
    FROM pages l JOIN pages h USING (month_start)
    WHERE h.landing_url = '/home' AND regexp_full_match(l.landing_url, '/lander-[1-5]')
)

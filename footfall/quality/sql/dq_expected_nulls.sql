SELECT count(*) AS total_sessions, count(utm_campaign) AS sessions_with_campaign,
    count(*) FILTER (utm_campaign IS NULL) AS sessions_without_campaign,
    floor(10000 * sessions_without_campaign / nullif(count(*), 0) + 0.5) / 100 AS pct_no_campaign
FROM website_sessions

SELECT month_start,
    count(*) FILTER (sales > 0) AS converted_sessions,
    count(*) FILTER ('thank_you' IN page_types) AS confirmed_sessions,
    count(*) FILTER (sales > 0 AND NOT 'thank_you' IN page_types) AS order_only_sessions,
    count(*) FILTER (sales = 0 AND 'thank_you' IN page_types) AS confirmation_only_sessions,
    100 * order_only_sessions / nullif(converted_sessions, 0) AS untracked_pct
FROM visits WHERE month_start IS NOT NULL GROUP BY month_start

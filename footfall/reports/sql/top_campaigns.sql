SELECT row_number() OVER (ORDER BY sum(sales) DESC, count(*) DESC,
        utm_source NULLS LAST, utm_campaign, utm_content NULLS LAST)::INTEGER AS campaign_rank,
    utm_source, utm_campaign, utm_content, count(*) AS sessions, sum(sales)::BIGINT AS orders,
    sum(revenue)::DECIMAL(20, 2) AS revenue_usd, 100 * avg(sales) AS conversion_rate_pct
FROM visits WHERE utm_campaign IS NOT NULL
GROUP BY utm_source, utm_campaign, utm_content
QUALIFY campaign_rank <= 20

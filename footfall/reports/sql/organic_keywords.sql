WITH referrals AS (
    SELECT *, split_part(http_referer, '#', 1) AS address,
        if(contains(address, '?'), address[instr(address, '?') + 1:], '') AS query_string,
        replace([p[3:] FOR p IN string_split(query_string, '&') IF starts_with(p, 'q=')][1],
            '+', ' ') AS written
    FROM visits WHERE utm_source IS NULL AND http_referer IS NOT NULL
)
SELECT
    if(contains(http_referer, '://'), lower(regexp_extract(http_referer, '://([^/?#]*)', 1)), NULL)
        AS referer_host,
    nullif(lower(trim(if(regexp_full_match(written, '([^%]|%[0-9a-fA-F]{2})*'),
        coalesce(try(url_decode(written)), written), written), ' ')), '') AS keyword,
    landing_url, count(*) AS sessions, sum(sales)::BIGINT AS orders,
    sum(revenue)::DECIMAL(20, 2) AS revenue_usd, 100 * avg(sales) AS conversion_rate_pct
FROM referrals GROUP BY ALL

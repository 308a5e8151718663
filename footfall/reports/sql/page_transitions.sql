WITH views AS (FROM distinct_views WHERE website_session_id IS NOT NULL)
SELECT *, 100 * moves / sum(moves) OVER (PARTITION BY from_page) AS share_pct FROM (
    SELECT coalesce(a.page_type, 'entry') AS from_page, coalesce(b.page_type, 'exit') AS to_page,
        count(*) AS moves
    FROM views a
    FULL JOIN views b ON a.website_session_id = b.website_session_id AND b.place = a.place + 1
    GROUP BY ALL
)

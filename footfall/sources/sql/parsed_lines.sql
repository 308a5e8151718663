-- Shared by all statements: the uploaded lines, split into values and judged.
export_columns(file_name, names) AS (VALUES
    ('website_sessions.csv', ['website_session_id', 'created_at', 'user_id', 'is_repeat_session',
        'utm_source', 'utm_campaign', 'utm_content', 'device_type', 'http_referer']),
    ('website_pageviews.csv', ['website_pageview_id', 'created_at', 'website_session_id',
        'pageview_url']),
    ('orders.csv', ['order_id', 'created_at', 'website_session_id', 'user_id',
        'primary_product_id', 'items_purchased', 'price_usd', 'cogs_usd']),
    ('order_items.csv', ['order_item_id', 'created_at', 'order_id', 'product_id',
        'is_primary_item', 'price_usd', 'cogs_usd']),
    ('order_item_refunds.csv', ['order_item_refund_id', 'created_at', 'order_item_id', 'order_id',
        'refund_amount_usd']),
    ('products.csv', ['product_id', 'created_at', 'product_name'])
),
split_lines AS (
    SELECT *,
        file_name = 'website_pageviews.csv' AS quoted,
        quoted AND NOT regexp_full_match(
            line_text || ',', '( *("([^"]|"")*" *|[^," ][^,]*|),)*') AS broken,
        CASE WHEN quoted THEN [
            if(starts_with(trim(f, ' '), '"'), replace(trim(f, ' ')[2:-2], '""', '"'), trim(f, ' '))
            FOR f IN regexp_extract_all(line_text || ',', '( *("([^"]|"")*" *|[^," ][^,]*|)),', 1)]
        ELSE [trim(f, ' ') FOR f IN string_split(regexp_replace(line_text, '\r$', ''), ',')]
        END AS fields
    FROM landing_lines JOIN export_columns USING (file_name)
    WHERE line_no <> 1
),
line_values AS (
    SELECT *, [if(f IN ('NULL', 'null', 'N/A', 'NaN', ''), NULL, f) FOR f IN fields] AS v
    FROM split_lines
),
unfit_values AS (
    SELECT line_id, arg_min(name, place) AS unfit_column
    FROM (
        SELECT line_id, unnest(names) AS name, unnest(v) AS value,
            generate_subscripts(names, 1) AS place
        FROM line_values WHERE NOT broken AND len(v) = len(names)
    )
    WHERE value IS NOT NULL AND NOT CASE
        WHEN ends_with(name, '_id')
            THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN name IN ('is_repeat_session', 'is_primary_item', 'items_purchased')
            THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL
        WHEN ends_with(name, '_usd')
            THEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
                AND try_cast(regexp_extract(value, '^[^.]*(\.[0-9]{1,3})?') AS DECIMAL(38, 3))
                    BETWEEN -99999999.994 AND 99999999.994 IS TRUE
        WHEN name = 'created_at'
            THEN strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                IS NOT DISTINCT FROM value AND value BETWEEN '0001' AND '9999-13'
        ELSE true END
    GROUP BY line_id
),
parsed_lines AS (
    SELECT line_id, upload_id, file_name, line_no, line_text, v, unfit_column AS bad_column,
        CASE WHEN broken THEN 'quoting' WHEN len(v) <> len(names) THEN 'field_count'
            WHEN unfit_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM line_values LEFT JOIN unfit_values USING (line_id)
),
uploaded_sessions AS (
    SELECT line_id, try_cast(v[1] AS BIGINT) AS website_session_id,
        try_cast(v[2] AS TIMESTAMP) AS created_at, try_cast(v[3] AS BIGINT) AS user_id,
        try_cast(v[4] AS INTEGER) AS is_repeat_session, v[5] AS utm_source, v[6] AS utm_campaign,
        v[7] AS utm_content, v[8] AS device_type, v[9] AS http_referer
    FROM parsed_lines WHERE file_name = 'website_sessions.csv' AND reason IS NULL
),
uploaded_pageviews AS (
    SELECT line_id, try_cast(v[1] AS BIGINT) AS website_pageview_id,
        try_cast(v[2] AS TIMESTAMP) AS created_at, try_cast(v[3] AS BIGINT) AS website_session_id,
        v[4] AS pageview_url
    FROM parsed_lines WHERE file_name = 'website_pageviews.csv' AND reason IS NULL
),
uploaded_orders AS (
    SELECT line_id, try_cast(v[1] AS BIGINT) AS order_id, try_cast(v[2] AS TIMESTAMP) AS created_at,
        try_cast(v[3] AS BIGINT) AS website_session_id, try_cast(v[4] AS BIGINT) AS user_id,
        try_cast(v[5] AS BIGINT) AS primary_product_id,
        try_cast(v[6] AS INTEGER) AS items_purchased,
        try_cast(v[7] AS DECIMAL(10, 2)) AS price_usd, try_cast(v[8] AS DECIMAL(10, 2)) AS cogs_usd
    FROM parsed_lines WHERE file_name = 'orders.csv' AND reason IS NULL
)

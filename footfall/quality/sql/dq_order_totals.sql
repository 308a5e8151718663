SELECT * FROM (
    SELECT order_id,
        unnest(if(count(i.order_item_id) = 0, ['no_items'], [
            if(o.items_purchased IS DISTINCT FROM count(*), 'item_count', NULL),
            if(o.price_usd IS DISTINCT FROM sum(i.price_usd), 'price', NULL),
            if(o.cogs_usd IS DISTINCT FROM sum(i.cogs_usd), 'cogs', NULL),
            if([o.primary_product_id] IS DISTINCT FROM
                list(i.product_id) FILTER (i.is_primary_item = 1), 'primary_product', NULL)
        ])) AS problem,
        count(i.order_item_id) AS items_found
    FROM distinct_orders o LEFT JOIN distinct_items i USING (order_id)
    GROUP BY order_id, o.items_purchased, o.price_usd, o.cogs_usd, o.primary_product_id
)
WHERE problem IS NOT NULL

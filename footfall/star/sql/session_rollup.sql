SELECT website_session_id, traffic_source_type, views AS pageviews, landing_url,
    seconds AS session_seconds,
    'product' IN page_types AS reached_product, 'cart' IN page_types AS reached_cart,
    'shipping' IN page_types AS reached_shipping, 'billing' IN page_types AS reached_billing,
    sales AS orders, sales > 0 AS converted
FROM visits

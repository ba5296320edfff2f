SELECT unnest(range(1, 8)) AS step_no,
    unnest(['landing', 'products', 'product_detail', 'cart', 'shipping', 'billing', 'converted']) AS funnel_step

"""Table descriptions shown in the warehouse catalog."""

DESCRIPTIONS = {
    "shop_orders": "Orders as the source holds them, with the price and cost of the whole basket.",
    "order_items": "One row per unit sold, as the source holds them.",
    "order_item_refunds": "One row per refund paid, as the source holds them.",
    "products": "The product list as the source holds it.",
    "website_sessions": "One row per visit with its marketing tags, as the source holds them.",
    "website_pageviews": "One row per page shown, as the source holds them.",
    "stg_orders": "Typed orders with calendar fields, profit, margin and a flag for baskets of several items.",
    "stg_order_items": "Typed units with their sale date, profit and a flag for cross-sales.",
    "stg_order_item_refunds": "Typed refunds with the date on which they were issued.",
    "stg_products": "Typed products with their launch time and short label.",
    "stg_sessions": "Typed sessions with visitor type, channel and defaults for missing tags.",
    "stg_pageviews": "Typed pageviews with their date and funnel step.",
    "mart_daily_orders": "Orders, buyers, revenue and profit per day. A whole order counts for its primary product.",
    "mart_product_items": "Units, revenue and refunds per month and product. A refund counts when it is issued.",
    "mart_traffic_summary": "Sessions, visitors and conversion per month and segment. Orders count by their session.",
}

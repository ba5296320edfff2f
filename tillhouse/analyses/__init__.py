"""Business, product, customer, channel and funnel reports computed from staging tables."""

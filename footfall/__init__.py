"""Web-traffic, funnel and commerce analytics for an online shop, on Apache Spark."""

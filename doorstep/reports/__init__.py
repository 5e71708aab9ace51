"""Reports on deliveries, reviews, sellers, routes and buyers."""

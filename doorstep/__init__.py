"""Order and delivery analytics for online marketplaces, on Apache Spark."""

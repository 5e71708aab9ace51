"""Standard reports on orders, order lines and documents."""

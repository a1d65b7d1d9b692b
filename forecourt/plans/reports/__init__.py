"""Business reports on sales, dealers, customers and stock."""

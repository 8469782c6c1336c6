"""Analytics views for SQL users."""

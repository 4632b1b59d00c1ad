"""Statistical models over the price history. Each logs its performance on held-out data."""

"""DataFrame transformations for market data."""

"""DataFrame transforms and aggregations."""

"""DataFrame transformations that prepare, split, validate and profile rating data."""

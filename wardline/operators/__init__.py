"""DataFrame transformations for loading, extracting, validating and matching records."""

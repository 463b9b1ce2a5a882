"""Writers: lossless file datasets, staged appends and the persisted batch-versioned table."""

"""DataFrame transformations: per-layer business rules and building blocks shared across jobs."""

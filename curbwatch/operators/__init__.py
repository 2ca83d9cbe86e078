"""DataFrame-to-DataFrame jobs, one module per domain of the report service."""

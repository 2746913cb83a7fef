"""DataFrame operators over the clinical tables, one module per domain."""

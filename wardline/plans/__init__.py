"""Multi-step jobs that write tables: ingest, staging, upsert, layouts."""

"""DataFrame operators of the ingestion and metrics jobs."""

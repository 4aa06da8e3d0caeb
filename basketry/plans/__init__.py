"""The jobs' logic: ingestion, reports, sales, till-log, quality, basket and customer analytics."""

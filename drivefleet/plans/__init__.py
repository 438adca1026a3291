"""Query plans: reliability, fleet, data quality, ingest and report jobs."""

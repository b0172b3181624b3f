"""Jobs for event ingestion, data quality checks and late-arriving data."""

"""Dashboard datasets. Persisted ones live under ``dashboards`` and are overwritten on refresh."""

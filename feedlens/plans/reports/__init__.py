"""Daily reports, rankings and their underlying tables."""

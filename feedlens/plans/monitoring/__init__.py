"""15-minute metrics and anomaly alerts for the feed and messenger services."""

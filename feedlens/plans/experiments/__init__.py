"""A/A and A/B analysis of the feed. Results always describe treatment relative to control."""

"""Idempotent writers: retries and reruns produce the same rows as a single run."""

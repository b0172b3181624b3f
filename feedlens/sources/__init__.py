"""Readers that validate their input against a declared schema before processing starts."""

"""Incremental rebuild of event features as new sessions land."""

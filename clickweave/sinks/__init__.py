"""Idempotent writers for report tables."""

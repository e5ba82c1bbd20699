"""Readers for the business exports and storage for derived tables."""

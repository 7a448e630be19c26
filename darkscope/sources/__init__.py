"""Readers for the raw tables and the small configuration tables."""

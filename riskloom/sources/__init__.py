"""Readers for the project's tables and the cleaned base frame."""

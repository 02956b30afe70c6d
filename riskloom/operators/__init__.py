"""Reusable distributed operators (DataFrame level, no driver-side loops)."""

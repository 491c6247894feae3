"""Analytical reports built on the gold tables and the underlying record version history."""

"""Readers for the raw feeds and the warehouse tables."""

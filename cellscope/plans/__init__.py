"""Analytical plans over the warehouse tables, each a DataFrame function."""

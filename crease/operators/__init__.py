"""Reusable relational building blocks: joins, cleaning and merges."""

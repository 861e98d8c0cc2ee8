"""Reusable relational building blocks: keyed upsert, delete, top-k, extremes."""

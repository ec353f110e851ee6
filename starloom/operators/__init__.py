"""Reusable DataFrame transformations: keys, lookups, dimensions, facts, summaries, constraints and statistics."""

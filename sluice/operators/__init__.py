"""Reusable DataFrame operators: lookups, list exclusion, degrees, top-k, graphs, sketches."""

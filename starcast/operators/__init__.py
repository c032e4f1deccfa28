"""Reusable DataFrame transformations. Reading input and writing output is left to the jobs."""

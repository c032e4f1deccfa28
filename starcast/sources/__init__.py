"""Readers for input tables, text files and archives, and storage for results and intermediate tables."""

"""Readers for the landed message tables, as batch or as streams."""

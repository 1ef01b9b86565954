"""Analytical DataFrame transformations, compatible with `DataFrame.transform`."""

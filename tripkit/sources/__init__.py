"""Readers for landed trip files, lake datasets, catalog tables and databases."""

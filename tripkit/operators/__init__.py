"""Reusable DataFrame transformations: cleaning, zone enrichment, ranking and duplicate handling."""

"""Reusable DataFrame transformations, all of which handle heavily skewed keys."""

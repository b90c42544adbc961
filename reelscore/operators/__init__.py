"""Reusable relational and statistical DataFrame transformations."""

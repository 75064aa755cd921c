"""Costing rules implemented as DataFrame transformations."""

"""Accounting and audit reports, implemented as DataFrame transformations."""

"""End-to-end runs that validate, merge and rebuild tables."""

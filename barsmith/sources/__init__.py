"""Readers for landed responses, CSV replay lines, stored bars and snapshot tables."""

"""Composed plans: the layered warehouse, its stored build and the named queries."""

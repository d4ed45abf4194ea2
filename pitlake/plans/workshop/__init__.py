"""Mechanic performance and workshop order flow analysis."""

"""Approximate aggregations using fixed-size sketches, mergeable across tasks and periods."""

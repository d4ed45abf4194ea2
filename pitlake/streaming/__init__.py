"""Tables maintained incrementally by Structured Streaming to match a full batch recomputation.

Corrections arrive weeks late, so there are no watermarks and late data is never dropped.
"""

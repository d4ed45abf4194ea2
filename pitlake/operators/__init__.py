"""Skew-resistant DataFrame operators for data where one key accounts for many of the rows."""

"""Data quality reports on issues in the raw data and how cleaning handles them."""

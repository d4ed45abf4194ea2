"""Customer identity resolution, loyalty metrics and market basket analysis."""

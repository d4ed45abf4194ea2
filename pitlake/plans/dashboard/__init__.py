"""Executive dashboard cards and their shared filters."""

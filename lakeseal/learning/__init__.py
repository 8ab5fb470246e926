"""Models that help repair objects with missing or incorrect metadata."""

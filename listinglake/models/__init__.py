"""Models trained on the property records."""

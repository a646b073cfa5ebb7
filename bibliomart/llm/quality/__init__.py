"""Document quality metrics and classification."""

"""Models trained on the indexed pages to improve search."""

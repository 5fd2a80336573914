"""Table storage: the published warehouse and the shared scratch directory."""

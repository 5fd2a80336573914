"""Source definitions and loaders for the catalogue."""

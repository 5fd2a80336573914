"""Film, genre and people analytics that count each film once, avoiding the fact table's fan-out."""

"""Models that predict missing catalogue data, trained on older films with recent ones held out for evaluation."""

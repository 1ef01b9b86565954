"""Models that are trained on one batch of trips and used to score others."""

"""Models trained on the ranking history."""

"""Models trained on the tick history."""

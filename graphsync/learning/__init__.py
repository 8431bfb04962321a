"""Models trained on the graph and the call log to make loads safer and the graph more complete."""

"""Models trained on closed months to make predictions for open months."""

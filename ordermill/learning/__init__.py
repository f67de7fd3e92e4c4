"""Models trained on the valid invoice lines. Each is persisted, and predictions are evaluated on held-out data."""

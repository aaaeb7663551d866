"""Collections analytics built on the daily report and its input tables."""

"""Next-day rain classifiers: feature preparation, training, validation and model persistence."""

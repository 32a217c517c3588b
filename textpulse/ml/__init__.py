"""Training, tuning, persistence and scoring for the feature model and classifiers."""

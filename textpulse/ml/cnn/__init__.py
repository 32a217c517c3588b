"""Convolutional text classifier: word ID sequences, network definition and data-parallel training."""

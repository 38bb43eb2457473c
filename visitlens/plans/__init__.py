"""Spark ML stages, the two classifiers, training, tuning and persistence."""

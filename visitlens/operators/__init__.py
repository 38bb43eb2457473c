"""DataFrame -> DataFrame analytics over histories, labels and linear models."""

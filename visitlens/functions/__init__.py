"""Column -> Column building blocks shared by batch, request and stream jobs."""

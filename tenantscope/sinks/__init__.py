"""Writing the pipeline's tables."""

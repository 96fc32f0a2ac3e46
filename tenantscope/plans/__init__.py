"""The pipeline's jobs: sync, grant store, catalog mirror and reports."""

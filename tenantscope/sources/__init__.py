"""Typed readers for the inputs of the entitlement pipeline."""

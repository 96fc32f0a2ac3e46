"""DataFrame -> DataFrame building blocks of entitlement filtering."""

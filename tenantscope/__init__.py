"""tenantscope: multi-tenant row-level entitlement filtering on PySpark.

The library turns tenant listings, assignment exports, hand-kept grants and
group memberships into the set of tenants each reader may see, and applies
that set to tenant-scoped tables as a semi join plus a current-name label.

Layout:

* ``functions``  column expressions (canonical tenant ids, principal names,
  UTC time parts) and schema checks;
* ``sources``    typed readers for the listing, assignment export and catalog
  column listing;
* ``operators``  DataFrame -> DataFrame building blocks (membership closure,
  grant union, entitlement filter, labels, merge);
* ``sinks``      the library's own tables: append, replace, upsert and publish;
* ``plans``      the jobs: sync, bootstrap, catalog mirror and reports;
* ``streaming``  Structured Streaming variants of the restricted copy,
  rollups and tenant upserts;
* ``jobs``       one function per published job, taking ``(spark, root)``
  where ``root`` is a folder holding the input tables as Parquet.
"""

DEFAULT_CALLER = "all-analysts"
TENANT_KEY = "workspace_id"
TENANT_LABEL = "workspace_name"

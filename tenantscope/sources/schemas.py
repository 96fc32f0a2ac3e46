"""Declared schemas of the pipeline's tables. Every field is nullable."""

from __future__ import annotations

from pyspark.sql import types as T

S, L = T.StringType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The account service's tenant listing, one row per tenant per sync run.
LISTING = _struct(
    ("workspace_id", L), ("run_id", L), ("listed_at", T.TimestampType()),
    ("account_id", S), ("workspace_name", S), ("deployment_name", S), ("cloud", S),
    ("aws_region", S), ("location", S), ("azure_workspace_info", S), ("creation_time", L),
    ("credentials_id", S), ("managed_services_customer_managed_key_id", S), ("network_id", S),
    ("pricing_tier", S), ("private_access_settings_id", S), ("storage_configuration_id", S),
    ("storage_customer_managed_key_id", S), ("workspace_status", S),
    ("workspace_status_message", S),
)

# Tenant table, aws variant: 15 columns.
AWS_TENANT = _struct(
    ("account_id", S), ("aws_region", S), ("creation_time", L), ("credentials_id", S),
    ("deployment_name", S), ("managed_services_customer_managed_key_id", S), ("network_id", S),
    ("pricing_tier", S), ("private_access_settings_id", S), ("storage_configuration_id", S),
    ("storage_customer_managed_key_id", S), ("workspace_id", L), ("workspace_name", S),
    ("workspace_status", S), ("workspace_status_message", S),
)

# Tenant table, azure variant: 10 columns; azure_workspace_info stays JSON text.
AZURE_TENANT = _struct(
    ("account_id", S), ("azure_workspace_info", S), ("creation_time", L), ("deployment_name", S),
    ("location", S), ("pricing_tier", S), ("workspace_id", L), ("workspace_name", S),
    ("workspace_status", S), ("workspace_status_message", S),
)

TENANT_VARIANTS = {"aws": AWS_TENANT, "azure": AZURE_TENANT}

PRINCIPAL = _struct(
    ("user_name", S), ("service_principal_name", S), ("group_name", S), ("display_name", S),
)

ASSIGNMENT = _struct(("principal", PRINCIPAL), ("permissions", T.ArrayType(S, True)))

# One assignment response per tenant per run.
ASSIGNMENT_EXPORT = _struct(
    ("run_id", L), ("workspace_id", L), ("fetched_at", T.TimestampType()), ("error", S),
    ("assignments", T.ArrayType(ASSIGNMENT, True)),
)

SYNCED_GRANTS = _struct(
    ("workspace_id", L), ("workspace_name", S), ("identity_name", S), ("identity_type", S),
    ("permissions", T.ArrayType(S, True)), ("display_name", S),
)

MANUAL_GRANTS = _struct(("workspace_id", S), ("identity_name", S))

GROUP_MEMBERS = _struct(("member", S), ("group_name", S))

CLOSURE = _struct(("principal", S), ("identity_name", S), ("depth", T.IntegerType()))

CATALOG_COLUMNS = _struct(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("table_type", S),
    ("column_name", S), ("ordinal_position", T.IntegerType()), ("data_type", S),
)

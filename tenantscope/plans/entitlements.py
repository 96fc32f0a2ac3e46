"""Who may read which tenant, composed from the four entitlement inputs.

:class:`Entitlements` wires the tenant listing, assignment export, hand-kept
grants and group memberships into the relations every restricted read and
report needs. The tenant table, labels and grants are dimension-sized and reused by
several joins, so they are cached on first use; membership closures are
computed level by level and checkpointed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.access import entitled_tenants, restrict, tenant_labels
from tenantscope.operators.classes import AccessClasses, access_classes
from tenantscope.operators.grants import combine_grants, held_by
from tenantscope.operators.membership import caller_identities, membership_closure
from tenantscope.operators.shared_access import SharedAccess, shared_access
from tenantscope.plans.sync import current_synced_grants, current_synced_pairs, current_tenants
from tenantscope.session import reusable, while_filling


@dataclass
class Entitlements:
    listing: DataFrame
    export: DataFrame
    manual: DataFrame
    members: DataFrame
    stored_grants: DataFrame | None = None  # the synced grants table; without it they are derived from the export

    @cached_property
    def tenants(self) -> DataFrame:
        """The tenant table after all sync runs, one row per tenant."""
        return reusable(current_tenants(self.listing))

    @cached_property
    def labels(self) -> DataFrame:
        return reusable(tenant_labels(self.tenants))

    @cached_property
    def synced(self) -> DataFrame:
        if self.stored_grants is not None:
            return reusable(self.stored_grants)
        return reusable(current_synced_grants(self.listing, self.export))

    @cached_property
    def grants(self) -> DataFrame:
        return reusable(combine_grants(self.synced, self.manual))

    @cached_property
    def access_grants(self) -> DataFrame:
        """The grants as ``(workspace_id text, identity_name, source)`` for access
        checks: the same pairs as :attr:`grants`, without resolving synced rows."""
        if self.stored_grants is not None:
            return self.grants
        return reusable(combine_grants(current_synced_pairs(self.listing, self.export), self.manual))

    def identities(self, caller: str) -> DataFrame:
        return caller_identities(self.members, caller)

    def caller_grants(self, caller: str) -> DataFrame:
        return held_by(self.grants, self.identities(caller))

    def entitled(self, caller: str) -> DataFrame:
        """``(workspace_id, workspace_name)`` of the tenants the caller may read.

        The caller's group search runs one small job per level; the grant and
        label caches are filled by concurrent jobs meanwhile, as they do not
        depend on it.
        """
        grants, labels = self.access_grants, self.labels
        identities = while_filling([grants, labels], lambda: self.identities(caller))
        return entitled_tenants(grants, identities, labels)

    def restricted(self, facts: DataFrame, caller: str) -> DataFrame:
        return restrict(facts, self.entitled(caller))

    @cached_property
    def principals(self) -> DataFrame:
        """Every non-null name in memberships or in granted identities."""
        m = self.members
        names = (m.select(F.col("member").alias("principal"))
                 .unionByName(m.select(F.col("group_name").alias("principal")))
                 .unionByName(self.access_grants.select(F.col("identity_name").alias("principal"))))
        return names.where(F.col("principal").isNotNull()).distinct()

    @cached_property
    def closure(self) -> DataFrame:
        """``(principal, identity_name, depth)`` for every principal.

        The tenant labels, which every matrix report joins, are cached by a
        concurrent job while the search runs level by level.
        """
        return while_filling([self.labels], lambda: membership_closure(self.members, self.principals))

    @cached_property
    def classes(self) -> AccessClasses:
        """Principals that read the same tenants, for reports that need no single pairs."""
        return access_classes(self.access_grants, self.closure)

    @cached_property
    def shared(self) -> SharedAccess:
        """What principals read, without listing the tenants of wide groups for every member."""
        return shared_access(self.access_grants, self.closure)

    @cached_property
    def matrix(self) -> DataFrame:
        """``(principal, workspace_id, workspace_name)`` for every readable tenant."""
        return self.shared.readable(self.labels).select("principal", "workspace_id", "workspace_name")

"""Identity resolution across misspelled names, changed identifiers and mistyped SSNs."""

from tieout.plans.identity.aliases import subscriber_alias_resolution
from tieout.plans.identity.crosswalk import (
    crosswalk_upsert,
    subscriber_name_suggestions,
)
from tieout.plans.identity.links import member_identity_clusters

__all__ = [
    "crosswalk_upsert",
    "member_identity_clusters",
    "subscriber_alias_resolution",
    "subscriber_name_suggestions",
]

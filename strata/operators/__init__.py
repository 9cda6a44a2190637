"""DataFrame operators the warehouse is built from."""

from strata.operators.checks import distinct_values, key_counts, later_than, leading_spaces, outside_range
from strata.operators.dedup import drop_null_keys, latest_per_key
from strata.operators.joins import Lookup, at_most, checked_join, fits_broadcast, hot_keys, lookup_join, lookups, salted_lookup
from strata.operators.keys import Keyed, checkpointed, ensure_checkpoint_dir, partition_offsets, with_dense_key
from strata.operators.ranking import exclusive_prefix_sum, strictly_worse_counts
from strata.operators.topk import top_k_global, top_k_per_group
from strata.operators.versions import sequence_versions

__all__ = [
    "Keyed",
    "Lookup",
    "at_most",
    "checked_join",
    "checkpointed",
    "distinct_values",
    "drop_null_keys",
    "ensure_checkpoint_dir",
    "exclusive_prefix_sum",
    "fits_broadcast",
    "hot_keys",
    "key_counts",
    "later_than",
    "latest_per_key",
    "leading_spaces",
    "lookup_join",
    "lookups",
    "outside_range",
    "partition_offsets",
    "salted_lookup",
    "sequence_versions",
    "strictly_worse_counts",
    "top_k_global",
    "top_k_per_group",
    "with_dense_key",
]

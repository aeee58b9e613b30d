"""Generic DataFrame operators: each takes and returns DataFrames and collects nothing."""
from tripmart.operators.dedup import distinct_with_copies, first_n_per_key, first_per_key
from tripmart.operators.joins import attach_scalar, insert_absent, key_condition, lookup_with_default
from tripmart.operators.profile import profile
from tripmart.operators.relational import (
    coerce,
    delete_where,
    distinct_values,
    fill_defaults,
    latest_snapshot,
    project,
    require_keys,
)

__all__ = [
    "attach_scalar",
    "coerce",
    "delete_where",
    "distinct_values",
    "fill_defaults",
    "latest_snapshot",
    "project",
    "require_keys",
    "distinct_with_copies",
    "first_n_per_key",
    "first_per_key",
    "insert_absent",
    "key_condition",
    "lookup_with_default",
    "profile",
]

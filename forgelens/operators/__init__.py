"""Reusable relational building blocks: identity resolution, branch reduction,
per-key picks, dense ids and interval overlap."""

from forgelens.operators.branches import (
    commit_branch,
    commit_branch_name,
    commits_on_any_branch,
    commits_on_master,
)
from forgelens.operators.identity import (
    bridge,
    enrollment_candidates,
    in_period,
    profiled_bridge,
    profiles,
    registered,
    registered_bridge,
    with_profile,
)
from forgelens.operators.components import connected_components
from forgelens.operators.intervals import overlapping_pairs
from forgelens.operators.ranking import dense_index, first_per_key, top_per_key
from forgelens.operators.rows import complete_rows, fill_defaults, incomplete_rows
from forgelens.operators.sequences import with_next_time

__all__ = [
    "bridge",
    "commit_branch",
    "commit_branch_name",
    "commits_on_any_branch",
    "commits_on_master",
    "complete_rows",
    "connected_components",
    "dense_index",
    "enrollment_candidates",
    "fill_defaults",
    "first_per_key",
    "in_period",
    "incomplete_rows",
    "overlapping_pairs",
    "profiled_bridge",
    "profiles",
    "registered",
    "registered_bridge",
    "top_per_key",
    "with_next_time",
    "with_profile",
]

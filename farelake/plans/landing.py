"""Land queued files in the raw folder. Files are renamed, so no data is read or copied."""

import logging
from collections import Counter

from farelake.sources.paths import LakePath

log = logging.getLogger(__name__)

PLACEHOLDER = ".gitkeep"

Outcomes = dict[str, str]
"""Mapping of file name to landing outcome."""


def filter_names_by_outcome(outcomes: Outcomes, *selected_outcomes: str) -> list[str]:
    """Return the names with one of the selected outcomes, sorted by code point."""
    return sorted(
        name for name, outcome in outcomes.items() if outcome in selected_outcomes
    )


def plan_landing(queue: LakePath, raw: LakePath) -> Outcomes:
    """Classify entries as `ignored` (placeholder or incomplete), `discarded` (in raw) or `landed`."""
    existing_names = set(raw.names())

    def classify_entry(name: str) -> str:
        if name == PLACEHOLDER or not (queue / name).is_complete():
            return "ignored"
        return "discarded" if name in existing_names else "landed"

    return {name: classify_entry(name) for name in queue.names()}


def land_new_files(
    queue: LakePath, raw: LakePath, plan: Outcomes | None = None
) -> Outcomes:
    """Move new files to raw and retire those whose names already exist. Raw files are never modified.

    If an earlier `plan` is given, only the entries that still apply are executed.
    """
    current_plan = plan_landing(queue, raw)
    plan = current_plan if plan is None else plan
    pending = dict(plan.items() & current_plan.items())
    for name in filter_names_by_outcome(pending, "landed"):
        (queue / name).move_to(raw / name)
    queue.retire_children(filter_names_by_outcome(pending, "discarded"))
    log.info("queue: %s", dict(Counter(plan.values())) or "empty")
    return plan


def land_all_with_overwrite(queue: LakePath, raw: LakePath) -> Outcomes:
    """Move every queue entry to raw, retiring any existing file of the same name.

    Returns `kept`, `added` or `replaced` for each name in raw afterwards. Bronze retains the old
    version of a replaced file until `corrections.reload_files` is run for it.
    """
    queued = queue.names()
    outcomes = dict.fromkeys(raw.names(), "kept")
    outcomes |= {name: "replaced" if name in outcomes else "added" for name in queued}
    raw.retire_children(filter_names_by_outcome(outcomes, "replaced"))
    for name in queued:
        (queue / name).move_to(raw / name)
    log.info(
        "queue: %d entries landed, replacing %s",
        len(queued),
        filter_names_by_outcome(outcomes, "replaced"),
    )
    return outcomes

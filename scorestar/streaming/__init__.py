"""Structured Streaming jobs over the result extract and the enrolment change feed.

Every job reads its source with the declared schema, keeps progress (and any
state) in its checkpoint folder, and writes each micro-batch into a batch
log partitioned by batch id.  A replayed batch after a restart overwrites
its own partition with the same rows, so no batch is lost or counted twice.
"""
from scorestar.streaming.missing import missing_result_alerts, missing_results
from scorestar.streaming.results import (
    upsert_results, current_results, live_proficiency, current_proficiency,
    late_result_alerts, read_alerts,
)
from scorestar.streaming.roster import roster_current, current_roster
from scorestar.streaming.transfers import sent_scores, transfer_scores

__all__ = [
    
    "upsert_results", "current_results", "live_proficiency", "current_proficiency",
    "late_result_alerts", "read_alerts", "roster_current", "current_roster",
    "missing_result_alerts", "missing_results", "transfer_scores", "sent_scores",
]

"""Structured Streaming: click ingestion, live decisions, results and activity, and stateful operators."""
from gridseq.streaming.sequenced import (
    episodes_in_sequence, first_run_in_sequence, fold_in_sequence, new_items, stream_first_seen,
    toggles_in_sequence, with_history,
)
from gridseq.streaming.stateful import event_time_fold, stream_capped_toggle, stream_episodes, stream_first_run

__all__ = [ "episodes_in_sequence", "event_time_fold",
           "first_run_in_sequence", "fold_in_sequence", "new_items",
           
            "stream_capped_toggle", "stream_episodes",
           "stream_first_run", "stream_first_seen", "toggles_in_sequence", "with_history"]

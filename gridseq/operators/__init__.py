"""Generic DataFrame operators for cell tables and ordered event logs."""

from gridseq.operators.audit import reconcile_flags, sample_exact
from gridseq.operators.grid import (
    cell_lines, densify_grid, explode_grid, first_run, full_lines, grid_cells,
    line_runs, neighbor_count, run_completions,
)
from gridseq.operators.sequence import (
    CappedToggleState, capped_toggle, coverage_completion, episode_summary,
    first_write_wins, flag_streaks, funnel_times, ordered_steps, round_robin, row_numbers, running_counts,
    split_on_reset, take_until,
)

__all__ = [
    "CappedToggleState", "capped_toggle", "cell_lines", "coverage_completion",
    "densify_grid", "episode_summary", "explode_grid", "first_run",
    "first_write_wins", "flag_streaks", "full_lines", "funnel_times", "grid_cells", "line_runs",
    "neighbor_count", "ordered_steps", "reconcile_flags", "round_robin",
    "row_numbers", "run_completions", "running_counts", "sample_exact", "split_on_reset", "take_until",
]

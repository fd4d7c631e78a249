"""gridseq: grid and ordered-event-log analytics on Apache Spark.

The library has two layers:

* ``gridseq.operators`` -- generic DataFrame-to-DataFrame operators for cell
  tables (runs, full lines, neighbour counts, dense grids) and ordered event
  logs (first writes, funnels, episodes, quotas, exact samples).
* ``gridseq.plans`` -- the analytics jobs of an online board-game service
  (Connect Four, tic-tac-toe and Minesweeper click logs) built from those
  operators, and ``gridseq.streaming`` for their Structured Streaming forms.

Every job takes a :class:`gridseq.sources.Tables` (or a ``(spark, path)``
pair) and returns a lazy DataFrame, so Catalyst plans each job as a whole.
"""

from gridseq.session import build_session, checkpoint_dir
from gridseq.sources.tables import Tables

__all__ = ["Tables", "build_session", "checkpoint_dir"]

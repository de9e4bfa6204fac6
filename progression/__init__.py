"""progression: how a level grows with use and decays without it, on Spark.

Given usage events (minutes played per team, match and formation) and periodic
level snapshots (the experience level each team holds in each formation), the
library aligns every match with the next snapshot, selects cohorts that start
from scratch, removes unreliable series, and fits two families of gain-and-decay
models over whole parameter grids: a bounded bloc counter with a learned lookup
and a saturation curve ``a*x/(b+x)``.  Every step is a DataFrame job.

Sub-packages:

* ``functions``  column expressions (date parsing, clamps, rounding, labels)
* ``sources``    readers for the raw tables and the downloaded zip archives
* ``operators``  reusable DataFrame operators (densify, forward as-of join,
                 bounded running sum, modal lookup, macro MAE, curve fit, ...)
* ``plans``      the study's jobs, built from the operators
* ``streaming``  Structured Streaming and incremental versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

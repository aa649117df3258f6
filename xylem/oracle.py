"""Reference SQL statements of jobs, gathered from the modules that hold them.

Each statement is DuckDB SQL over the input tables registered as views
under their own names, in a UTC session, and states what the job of the
same name returns (rows in any order).  Jobs whose results plain SQL
cannot state exactly (samples, kernel densities, text parsing, streams)
have no statement; their tests use hand-built inputs instead.
"""

from __future__ import annotations

from xylem.plans import archive, chronologies, climate, cores, measurements

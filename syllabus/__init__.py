"""Spark jobs over a nested course catalog and the logs of people browsing it.

The catalog holds courses, each with an ordered list of assignments that carry
tags, linked files, copyable shell commands and an optional preview.  The
package loads and validates that catalog, flattens it while keeping array
positions, searches it, resolves selections with the same fallbacks a browser
page applies, encodes and classifies links, attaches file bodies to previews,
and replays browsing sessions (batch, incremental and streaming) into the
state the page showed after each action.

Every operator takes and returns DataFrames and is written with built-in
Spark expressions; the only Python running inside tasks is the ordered fold of
search steps in :mod:`syllabus.operators.replay`.
"""

__all__ = ["schema", "session"]

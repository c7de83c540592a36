"""sluice: Spark-native batch and streaming jobs over web request logs and call records.

The package is organised by role:

* ``sluice.sources``   - reading the input tables and writing results (text, JSON,
  slot folders, warehouse tables, JDBC imports).
* ``sluice.functions`` - column expressions (number blocks, host suffix keys, hour labels).
* ``sluice.operators`` - reusable DataFrame operators (lookup joins, list exclusion,
  degree counts, top-k, graph traversal, frequency sketches).
* ``sluice.plans``     - the jobs themselves, each a function returning a DataFrame.
* ``sluice.streaming`` - Structured Streaming versions of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

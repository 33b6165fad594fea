"""Daily indices from news event, mention and article feeds, built on Spark.

Subpackages:

- ``sources``: feed layouts, landed-table and raw-archive readers, sinks.
- ``functions``: column functions over the raw text fields.
- ``operators``: reusable DataFrame operators (selections, series, ranking,
  graph algorithms, sketches, validation).
- ``plans``: the jobs, each a function of a session and a tables root.
- ``streaming``: incremental upkeep of the daily series as files arrive.
"""

__version__ = "0.1.0"

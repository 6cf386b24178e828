"""cadenza: constraint-checked loading and reporting over a relational music catalogue, on Spark.

The library is organised by role:

* ``cadenza.sources``   - reading and writing tables (Parquet catalogue, JDBC, committed appends)
* ``cadenza.functions`` - column-level helpers (duration parsing, text rules, id assignment)
* ``cadenza.operators`` - DataFrame-to-DataFrame building blocks (filters, joins, checks, graphs)
* ``cadenza.plans``     - the catalogue jobs and reports composed from those blocks
* ``cadenza.streaming`` - the same jobs as Structured Streaming queries
* ``cadenza.jobs``      - every job bound to a catalogue location, taking ``(spark, root)``
"""

__version__ = "0.1.0"

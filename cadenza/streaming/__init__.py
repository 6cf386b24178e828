"""Catalogue jobs as Structured Streaming queries.

Every query writes through ``foreachBatch`` into a :class:`~cadenza.sources.committed.
CommittedFolder` using the micro-batch id as the commit number, and keeps its offsets
(and any aggregation state) in a Spark checkpoint folder next to its output.  A restart
replays at most the last uncommitted micro-batch, whose writes then overwrite the same
folders, so rows are neither repeated nor lost.
"""

"""Batch jobs that read tables, run several operators and write their outputs.

``snapshots`` publishes the cleaned table with a quarantine of bad-date rows,
``dashboard`` runs a dashboard refresh and the single-variant report,
``entries`` appends entry forms or extracted pages, and ``changes`` replays the
grid edit log restartably.
"""

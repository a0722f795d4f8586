"""Card price ledger: Spark jobs over dated trading-card price observations.

Operators are plain ``DataFrame -> DataFrame`` functions (``cardledger.operators``),
column helpers live in ``cardledger.functions``, readers and writers in
``cardledger.sources``, batch jobs in ``cardledger.plans`` and streaming jobs in
``cardledger.streaming``. ``cardledger.catalog`` names one job per report over a
folder of Parquet tables.
"""

__version__ = "0.1.0"

"""loglens: log and stream analytics on Spark DataFrames.

Column functions (``loglens.functions``), readers (``loglens.sources``),
writers (``loglens.sinks``), relational operators (``loglens.operators``),
batch reports (``loglens.plans``) and streaming jobs (``loglens.streaming``).
"""

__version__ = "0.1.0"

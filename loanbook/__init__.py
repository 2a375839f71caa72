"""loanbook: Spark jobs for a loan book kept as monthly snapshots.

``loanbook.plans`` holds the jobs (reports, history, checks, warehouse, extracts),
``loanbook.streaming`` the streaming ingest, ``loanbook.operators`` and
``loanbook.functions`` the building blocks, ``loanbook.sources`` the tables and files.
"""

__version__ = "0.1.0"

"""ledgerwise: reconcile large ledgers and build counterparty statements on Spark.

Sub-packages:

* ``functions`` – scalar column functions (blank handling, dates, derivations);
* ``operators`` – DataFrame-in, DataFrame-out building blocks (rules, lookups,
  comparisons, reconciliation, statements, graphs, sketches);
* ``sources`` – readers and writers (Parquet tables, spreadsheet workbooks);
* ``plans`` – ready-made jobs that wire the operators over a folder of tables;
* ``streaming`` – Structured Streaming jobs over arriving journal lines.
"""

__version__ = "0.1.0"

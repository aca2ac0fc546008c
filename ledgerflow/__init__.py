"""ledgerflow: double-entry bookkeeping on Spark.

Bank statements, card charges, cash receipts, year-end closing sheets, e-invoices,
coded entries and supplier invoice texts are turned into general-ledger journal
lines with DataFrame operators, then checked, masked and exported.

Layout:

* ``ledgerflow.functions``  column expressions (text, dates, money, keys, JSON)
* ``ledgerflow.sources``    readers for the files the feeds arrive in
* ``ledgerflow.operators``  DataFrame -> DataFrame steps (matching, posting, ...)
* ``ledgerflow.plans``      whole jobs over a folder of input tables
* ``ledgerflow.streaming``  file-stream versions of the loading jobs
* ``ledgerflow.sinks``      CSV, Parquet and JSON writers
"""

__version__ = "0.1.0"

"""docshift: move nested document collections into relational tables with Spark, and prove the move was right.

The package is organised by role:

* ``functions``  -- ``Column -> Column`` building blocks (nested access, dates, array literals, checksums).
* ``sources``    -- readers for document collections and relational targets, and the writable table handles.
* ``operators``  -- ``DataFrame -> DataFrame`` steps: mapping, profiling, reconciliation, contract checks, loads.
* ``plans``      -- the rate-push domain (document schema, 17-column mapping) and the named jobs built from the operators.
* ``streaming``  -- Structured Streaming versions of the load, deduplication, upsert and progress jobs.
"""

__version__ = "0.1.0"

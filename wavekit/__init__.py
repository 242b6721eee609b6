"""Survey-wave analytics on Spark.

wavekit turns a wave of retail-outlet survey estimates into dashboard tables:
it standardises raw codes through the mapping sheet's crosswalks, totals the
rounded estimates per region x urbanity x outlet-type cell, attaches the totals
to the cell summary of earlier waves, and derives wave-to-wave differences,
growth and shares of total.  Every job is a composition of DataFrame
transformations, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``functions``  - Column-level helpers (rounding, stratum prefix, cell keys).
* ``sources``    - table scans, the survey CSV reader, ingest and publishing.
* ``operators``  - DataFrame-to-DataFrame building blocks (joins, sums, reshapes).
* ``plans``      - the end-to-end jobs, each a function of (spark, tables_dir).
* ``streaming``  - Structured Streaming versions of the totals and the upsert.
"""

__version__ = "0.1.0"

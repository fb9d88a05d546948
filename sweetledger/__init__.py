"""sweetledger: cost and sales analytics for a confectionery workbook, on Spark.

The library reads the tabs of a shop's workbook (recipe cost lines, catalogue, raw
materials, sales log, billing and hand-kept summaries) and computes exact recipe costs,
rankings, page figures, period reports and exports as ordinary Spark DataFrame plans.

Layout:

* ``functions``  column expressions: number parsing, Brazilian currency text, search.
* ``sources``    reading workbook tables, CSV import/export, keyed upserts.
* ``operators``  DataFrame -> DataFrame transformations (costing, catalogue, sales, quality).
* ``plans``      whole jobs that take a session and a workbook folder and return a result.
* ``streaming``  the same figures kept current by Structured Streaming queries.
* ``parallel``   submitting independent jobs side by side.

``python -m sweetledger`` runs any job from the command line.
"""

__version__ = "0.1.0"

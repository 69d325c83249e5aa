"""shelfwise: Spark-native analytics for nested game-store catalogs and their sales.

The package is a set of plain functions from DataFrame to DataFrame built from
Spark's own expressions, grouped as follows:

* ``shelfwise.sources``   - readers for the catalog, the invoice lines and the JSON feed.
* ``shelfwise.functions`` - column expressions: date parsing, number parsing, genre tokens.
* ``shelfwise.operators`` - the analyses: flattening, filters, profiles, market and
  genre measures, sales, data quality, sketches, baskets and models.
* ``shelfwise.plans``     - end-to-end jobs that read the tables of one data folder,
  run an analysis and, where the job calls for it, write result tables.
* ``shelfwise.streaming`` - Structured Streaming jobs over the feed and the invoice lines.
"""

__version__ = "0.1.0"

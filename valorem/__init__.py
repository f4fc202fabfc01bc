"""valorem: Spark DataFrame analytics for dated prices, wages and economic series.

The package compares food prices with wages over time: yearly and weighted means,
the periods two datasets share, first and last snapshots, purchasing power,
running totals, forward and compound growth, and the gaps and lagged
correlations between growth series.  Everything is written with built-in Spark
expressions so that Catalyst plans it and the work scales with the cluster.

Layout:

* ``sources``   -- declared input schemas, checked parquet loading, view publishing.
* ``functions`` -- column expressions: exact means, rounding, dates, text.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the named analyses, each a function of (spark, root).
* ``streaming`` -- Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"

"""marketlake: an equity-prices-and-news warehouse built on Spark DataFrames.

The package turns landed feeds (company listings, market descriptions, daily price
bars and scored news articles) into keyed master-data dimensions, a merged
warehouse, staging models and marts that answer one question above all: did a
stock's price move the same way as that day's news sentiment?

Layout:

* ``functions``  column expressions (blank cleaning, keys, times, labels)
* ``sources``    readers and writers at the edges (tables, JSON payloads, files, JDBC)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, merges, identity,
  dimensions, staging models, marts, serving queries, quality checks)
* ``plans``      whole jobs that read the feed tables from a folder and return results
* ``streaming``  file-stream ingestion that keeps the warehouse current
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

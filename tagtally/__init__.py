"""tagtally: Spark-native analytics for dumps of short social-media posts.

Every step is a ``DataFrame -> DataFrame`` transformation built from Spark's
own column functions, so the steps chain with ``DataFrame.transform`` and
Catalyst plans the whole chain as one query.

Layout:

* ``functions``  column expressions (field splitting, UTF-16 length,
  hashtag grammar, epoch-to-day conversion)
* ``sources``    readers for dump lines, hashtag-count files and lookups
* ``operators``  the analytics: parsing, length bands, daily volume,
  hashtags, country labels, co-occurrence graphs, data-quality reports
* ``plans``      path-to-path batch jobs and their text sinks
* ``streaming``  Structured Streaming ingest and running counts
* ``catalog``    every named query as a function of (spark, tables_dir)
"""

__version__ = "0.1.0"

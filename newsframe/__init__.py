"""newsframe: news-article analytics as Spark DataFrame jobs.

The package ingests a raw JSON-lines feed of news articles, cleans it,
summarises it (category, year and byline statistics), builds hashed TF-IDF
features from headlines, and publishes the results into keyed tables that
answer batch lookups. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans the work and it runs the
same on one machine or a cluster.

Layout:

- ``sources``   readers and line parsers (JSON feed, TSV export, result files, keyed store)
- ``operators`` cleaning, aggregations, rankings, text features, keyed-table merges, lookups
- ``functions`` column expressions shared by the operators
- ``sinks``     text and Parquet writers
- ``plans``     end-to-end jobs and one function per named query
- ``streaming`` Structured Streaming versions of ingest and rolling statistics
"""

__version__ = "0.1.0"

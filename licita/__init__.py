"""licita: Spark jobs that turn versioned public-procurement records into an analysis-ready star.

The package is organised the way the data flows:

* ``sources``   reading paged API responses, dataset metadata and the Parquet archive;
* ``functions`` column expressions (parsing text fields, calendar parts, text folding);
* ``operators`` reusable DataFrame -> DataFrame steps (latest version per key, audits,
  dense surrogate ids, dimension building, inequality indices, upserts);
* ``plans``     the named jobs, each a function of ``(spark, tables_dir)``;
* ``streaming`` Structured Streaming forms of the refresh and ingestion jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

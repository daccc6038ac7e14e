"""reelstats: rating analytics for multi-genre movie catalogues on Apache Spark.

The library reads a movie catalogue, its rating log and a genre vocabulary,
conforms each movie's pipe-separated genre labels to vocabulary codes, and
answers per-genre, per-movie and per-user questions with DataFrame plans that
Catalyst can prune, push down and partially aggregate.

Layout:

* ``functions`` -- column expressions (genre tokens, rating validity, dates).
* ``sources``   -- table loading, raw CSV line parsing, CSV files and sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks and analyses.
* ``plans``     -- end-to-end jobs that read a table folder and answer a query.
* ``streaming`` -- Structured Streaming versions of the rating pipelines.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

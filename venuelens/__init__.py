"""Review analytics and venue recommendation on Spark DataFrames.

The package turns a dump of businesses, reviews, check-ins and tips into keyed
tables, summarizes popularity and sentiment per city and weekday, learns to
predict star ratings from review text, links short social posts to the venues
they mention, and ranks recommendations for a person, a city and a weekday
with collaborative filtering.

Layout:

* ``functions``  - ``Column`` helpers (text cleaning, dates, city keys, ...).
* ``sources``    - table readers, the raw JSON feed parser, keyed versioned
  Parquet tables and output writers.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"

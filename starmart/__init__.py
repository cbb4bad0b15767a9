"""starmart: turn messy operational feeds into a checked star-schema data mart on Spark.

The package is split by role:

* ``functions`` -- column expressions (cleaning, parsing, keys); nothing here triggers a job.
* ``operators`` -- generic DataFrame operators (deduplication, key lookups, data checks,
  graph components, interval and as-of joins) that know nothing about hotels.
* ``sources``   -- raw feed schemas, CSV parsing, table readers and writers.
* ``plans``     -- the hospitality mart: staging, dimensions, facts, the mart build,
  quality gates and analyst reports, composed from the generic operators.
* ``streaming`` -- Structured Streaming versions of the POS and marketing feeds.
"""

__version__ = "0.1.0"

"""patronlake: a customer-360 warehouse built from Spark DataFrame operators.

The library lands raw extracts of a media company's customer systems (website
accounts, CRM change log, form plugin, store order exports, marketing-mail
platform, startup directory), cleans and standardizes them, resolves records
from many systems into one identity per person, and builds a star schema,
person and company 360 tables, recency-weighted engagement scores and reports.

Layout:

* ``functions``  - ``Column -> Column`` cleaners and classifiers (native Spark
  expressions only, so they stay inside whole-stage code generation).
* ``operators``  - reusable ``DataFrame -> DataFrame`` building blocks
  (key-value pivots, latest-per-key, dense surrogate keys, upserts, checks).
* ``sources``    - readers of the landed tables, landing jobs and sinks.
* ``plans``      - the table pipelines and reports composed from the above.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

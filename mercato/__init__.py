"""mercato: a Spark-native star-schema ETL, data-quality audit and sales
analytics engine for marketplace order data.

Subpackages:

* ``functions`` - column expressions (date parsing, calendar, regions).
* ``sources`` - contract-bound readers and writers (Parquet, CSV, JDBC).
* ``operators`` - generic DataFrame operators (checked joins, dense keys,
  histograms, exact quantiles, profiles, insert-if-absent, constraints).
* ``plans`` - the marketplace jobs built from them: the star schema, the
  quality audit, the sales and logistics reports and the warehouse load.
* ``streaming`` - Structured Streaming versions of the line, sales and
  review jobs.
"""

__version__ = "0.1.0"

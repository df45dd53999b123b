"""txnrisk: fraud-risk analytics for labelled transaction tables on Apache Spark.

The package turns raw purchase, address-block and card-payment tables into
profiles, geolocated and engineered features, model-ready matrices, trained
classifiers, precision-recall evaluations and tree explanations.  Every step is
a DataFrame-to-DataFrame function or a Spark ML stage, so Catalyst plans the
work and it scales with the cluster.

Layout:

* ``sources``   - declared schemas, table readers and writers, model persistence
* ``functions`` - column expressions (address parsing, time parts, ...)
* ``operators`` - reusable relational building blocks (lookups, profiles,
  metrics, encoders, sampling, tree scoring and attribution, oversampling)
* ``plans``     - the jobs a data team runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

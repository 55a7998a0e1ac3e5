"""chirpflow: short-text sentiment classification and stream analytics on Spark.

Subpackages:

* ``functions`` -- Column expressions: cleaners, tokenisers, the split rule, windows.
* ``operators`` -- DataFrame transformations: corpus profiling, status collapse,
  window reports, frequent-word search.
* ``sources`` -- declared schemas, readers, message decoding, CSV and text sinks.
* ``plans`` -- the naive Bayes classifier on MLlib, training and evaluation.
* ``streaming`` -- Structured Streaming jobs built from the same pieces.
* ``jobs`` -- ready-made reports, each a function of (spark, data folder).
"""

__version__ = "0.1.0"

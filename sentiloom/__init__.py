"""sentiloom: sentiment analytics for short posts on Apache Spark.

The package cleans and tokenises post text with Spark column expressions,
builds hashed TF-IDF features, trains and evaluates a linear support vector
machine, labels posts Positive / Negative / Neutral, and keeps running
totals, an hourly timeline and the latest posts as ordinary tables, for batch
jobs and Structured Streaming alike.

Sub-packages:

* ``functions`` - column expressions (text cleaning, time buckets, bands).
* ``sources``   - declared schemas, readers, source filters, corpus labels.
* ``operators`` - features, model training and scoring, metrics, counters.
* ``streaming`` - the micro-batch classifier and its idempotent sinks.
* ``plans``     - ready-made jobs that read a folder of tables.
"""

__version__ = "0.1.0"

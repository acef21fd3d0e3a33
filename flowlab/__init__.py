"""flowlab: Spark-native preparation, training and evaluation of labelled flow records.

Sub-packages:

* ``functions`` - column expressions (label text, number parsing, seeded hashes).
* ``sources``   - readers for prepared tables and folders of CSV capture exports.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, sampling,
  splitting, features, models, metrics).
* ``plans``     - end-to-end jobs over named tables, one function per job.
* ``streaming`` - Structured Streaming jobs (ingest, scoring, running counts).
"""

__version__ = "0.1.0"

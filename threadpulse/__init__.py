"""threadpulse: sentiment analytics for online discussion communities on Apache Spark.

The library ingests landed post listings and comment threads, keeps the stored
community / post / comment tables, cleans legacy exports, scores comments with a
pluggable three-class sentiment scorer, and reports per-community sentiment
trends, distributions and per-post rollups -- for every community at once.

Layout:
    sources/    readers and writers (stored tables, landed snapshots, CSV, JSON)
    functions/  Column-level helpers (text cleaning, softmax, time buckets, bins)
    operators/  DataFrame -> DataFrame operators, composable with ``df.transform``
    plans/      end-to-end jobs that read a table folder and run the operators
    streaming/  Structured Streaming jobs for landed files
"""

__version__ = "0.1.0"

"""Panel analytics and long-horizon home-value growth forecasting on Spark.

The package turns a wide monthly price table into an eligible city panel,
derives point-in-time features and forward growth labels, trains one
boosted-tree model per horizon, and answers lookup, ranking, batch and map
requests, all as DataFrame jobs. An optional branch builds an
enrollment-weighted school index from assessment files.

Layout:
  functions/  Column expressions (key normalisation, number parsing, growth
              rates, map symbols, report formats).
  sources/    Reading the wide table and assessment files, the stage store.
  operators/  DataFrame -> DataFrame building blocks.
  plans/      Jobs that read named tables from a folder and chain operators.
  streaming/  Structured Streaming jobs for release feeds, request logs and
              landing assessment files.
"""

__version__ = "0.3.0"

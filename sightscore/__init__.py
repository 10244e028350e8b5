"""sightscore: anomaly detection over bird-sighting tables, built on Spark.

The package cleans raw tab-separated observation exports into feature rows,
draws reproducible samples, grows and applies isolation forests, and reports
scores, ranks, ROC AUC and hyperparameter-grid results -- every stage as a
Spark job, so whole tables can be scored rather than a sample.

Layout:
    sources    -- reading and writing tables and delimited text
    functions  -- column expressions (parsing, season, hashed draws, path math)
    operators  -- DataFrame-to-DataFrame building blocks
    plans      -- composed jobs and the named queries
    streaming  -- Structured Streaming versions of the cleaning and scoring jobs
"""

__version__ = "0.1.0"

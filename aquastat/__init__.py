"""aquastat: Spark-native analytics for station-based water-quality monitoring data.

The package turns delivered sample lines into typed tables and runs the
statistics, validation splits, spatial analysis, model training and
classifier diagnostics of a water-quality study as Spark jobs.

Layout:
    functions/  column expressions (date parsing, text normalisation, verdicts)
    sources/    table readers, ingestion jobs with quarantine, writers
    operators/  DataFrame -> DataFrame building blocks
    plans/      the named jobs, each taking (spark, tables_dir)
    streaming/  Structured Streaming versions of the running aggregates
"""

__version__ = "0.1.0"

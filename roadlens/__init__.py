"""roadlens: road-accident analytics as Spark jobs.

The package merges and cleans police accident exports, classifies free-text
causes with keyword rules held as data, reports when and where accidents
happen, finds hotspots with exact distributed density clustering, ranks the
factors behind severe outcomes and forecasts daily accident counts.

Layout:
    sources/    reading the stored tables, decoding raw export lines, CSV sinks
    functions/  column expressions (text, calendar, geometry, keyword rules)
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs that take (spark, data_dir) and return a DataFrame
    streaming/  Structured Streaming ingestion of arriving export files
"""

__version__ = "0.1.0"

"""Election results on Spark: ingest vote files, build checked result tables."""

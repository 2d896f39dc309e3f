"""A hospital data warehouse on Spark: validate the source tables, load a star schema, report on both."""

"""Jobs: the taxi star schema, reports, quality checks, loads and the pipeline."""

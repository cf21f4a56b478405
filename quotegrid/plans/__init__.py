"""Jobs: the pipeline steps that read and write storage, and the reports
that read the dataset's tables."""

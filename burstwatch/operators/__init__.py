"""DataFrame-to-DataFrame operators of the detector, ingest and trend jobs."""

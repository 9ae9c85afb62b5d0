"""End-to-end jobs and named reports over a data folder."""

"""Readers and writers: Parquet tables, delimited and JSON files, daily text files, TSV/CSV sinks."""

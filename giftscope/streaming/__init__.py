"""Structured Streaming jobs over the warehouse tables read as streams of Parquet files."""

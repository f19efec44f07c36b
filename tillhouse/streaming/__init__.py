"""Structured Streaming jobs that keep tables up to date as Parquet files are added to a source table.

Each job takes ``(spark, source, out_dir, pace)``. By default it processes all available files, stops and returns
its output table. Rerunning with the same ``out_dir`` resumes from the checkpoint. No job uses a watermark, so
late-arriving rows are always processed.
"""

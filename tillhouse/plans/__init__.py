"""Jobs that write output: the ingestion gate, the warehouse load and its individual steps, and the audits.

Each job takes ``(spark, source, out_dir)``, can resume after an interruption without repeating work, and returns
a summary or the rows that it wrote. Without ``out_dir``, it performs a trial run in a new directory under
``spark.checkpoint.dir``.
"""

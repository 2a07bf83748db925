"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the inputs described in `odograph.sources.inputs`. Jobs that write results
also accept ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

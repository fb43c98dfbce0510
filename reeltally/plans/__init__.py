"""Job definitions. Each job takes a Spark session and a source, reads its input, then saves and returns its output.

``source`` is a data directory path or a :class:`reeltally.sources.inputs.Inputs`. Jobs that write output
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

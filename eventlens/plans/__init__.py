"""Ready-to-run jobs over the landing tables, one function per job.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  Jobs that write sinks take their
output locations as arguments.
"""

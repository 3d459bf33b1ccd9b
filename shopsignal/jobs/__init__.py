"""End-to-end jobs that read a feed, write tables under an output directory and can be rerun.

The ``run_*`` functions are the entry points. The accompanying ``(spark, data_dir)`` queries run
a job on the tables in ``data_dir``, write to a scratch directory and return the job's output.
"""

"""Predefined queries that run each job on a data directory, all taking ``(spark, data_dir)``.

Queries that write output use a new warehouse or folder under ``spark.checkpoint.dir`` and the fixed
``RUN_TIME`` timestamp, so results are reproducible and comparable. To use a persistent warehouse,
call the jobs in ``plotmill.plans`` and ``plotmill.streaming`` or use the command line.
"""

from datetime import datetime

RUN_TIME = datetime(2024, 1, 1)

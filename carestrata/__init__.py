"""A clinical and genomics data lake on Apache Spark.

Hospital feeds are ingested (``sources``), cleaned and analysed (``clinical``, ``models``) and published as raw,
refined and consumption zones (``lake``, ``streaming``). ``functions`` and ``operators`` provide reusable
expressions and transformations, and ``plans`` has one ready-to-run entry point for each job.
"""

__version__ = "0.1.0"

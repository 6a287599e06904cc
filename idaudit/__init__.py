"""idaudit: Spark jobs for auditing national IDs across business entities, profiling
tables and exploring a data-inventory catalogue.

Layout: ``sources`` (reading tables and the entity registry), ``functions``
(column expressions, name matching, SQL functions), ``operators`` (DataFrame
to DataFrame building blocks), ``plans`` (the jobs, each taking
``(spark, folder)``), ``streaming`` (the incremental overlap of delivered hash
files), ``sinks`` (tables, CSV exports, report bundles).
"""

__version__ = "0.1.0"

"""Predefined queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries run the operators and jobs with default settings and write any output tables to the shared
scratch directory. To choose the output path, call the job in ``oxywarn.plans`` directly.
"""

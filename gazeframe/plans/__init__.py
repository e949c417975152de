"""The analyses of a two-site study, composed from the operators.

A query is a function ``(spark, data_dir) -> DataFrame`` over the directory of raw tables. A job also
writes tables, and takes the output directory as an optional third argument. Both are thin wrappers around
the stage classes ``StudyDataset``, ``LookingAnalysis``, ``GrowthCurveAnalysis`` and ``Pupillometry``,
which build each intermediate table once, on first use.
"""

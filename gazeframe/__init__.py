"""Gaze and pupil analytics for eye-tracking studies, on PySpark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``plans`` composes them into the analyses of a two-site study, and
``streaming`` updates tables incrementally as new exports arrive.
"""

__version__ = "0.1.0"

"""Operators that turn a crawled text corpus into training data for language models.

Filtering: ``quality``, ``toxicity``, ``url_reputation``, ``masked_lm``. Scanning: ``licenses``,
``secret_scan``. Deduplication: ``line_dedup``, ``jaccard_join``, ``decontamination``. Tokenization: ``bpe``.
``queries`` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

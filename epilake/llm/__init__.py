"""Operators that prepare a text corpus and its embeddings for training language models.

They read documents from the columns ``doc_id`` and ``text``, and embeddings from ``vec_id`` and
``embedding``. A *word* is a run of characters other than the space and U+0009 to U+000D.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

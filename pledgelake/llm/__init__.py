"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with `doc_id` and `text`, or with embeddings, and ignore other columns unless
documented otherwise. `queries` applies each one to a directory of tables. Nothing else in the
library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

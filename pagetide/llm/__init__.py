"""Operators that prepare text corpora for training language models.

Documents are DataFrames with `doc_id` and `text` columns. Operators that return documents pass
all other columns through, regardless of name, except that an input column with the same name as
one of the operator's output columns is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for LLM training: scan, score, deduplicate, mix, tokenize, archive and search.

Unless documented otherwise, per-document operators preserve all input rows and columns, treat null text
as empty, and overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""LLM training data preparation: extraction, filtering, deduplication, redaction and mixing.

Nothing else in the library imports this package. Its operators read `doc_id` and `text`, treat null text as
empty, and produce one result per input row, so duplicate rows get identical results.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Training-data operators: deduplication, filtering, redaction and tokenisation of text corpora.

Functions that run in Spark's Python workers are sent with their code, so the
workers need numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

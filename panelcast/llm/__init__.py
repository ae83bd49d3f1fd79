"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and the names of its columns and returns a
DataFrame. Functions that run in Python workers are shipped with the job, so
executors need only numpy, pyarrow and, for token ids, tiktoken.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text collections for training language models, as Spark jobs.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of one folder.
Functions that run inside tasks travel to the executors by value, so executors need numpy, pyarrow
and the tokenizer files, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Most operators add columns to the input DataFrame. Existing columns pass through unchanged unless
an output column of the same name replaces them. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

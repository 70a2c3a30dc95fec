"""Operators that turn a raw corpus into training data for language models.

Every operator takes and returns DataFrames, with input column names passed as arguments. Unless
documented otherwise, it returns one row per input row, including duplicates, with its output
columns appended to the input columns. An input column with the same name as an output column is
overwritten, no other name collisions are possible, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

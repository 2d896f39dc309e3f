"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and mixing.

Each operator takes DataFrames and reads only the columns listed in its docstring, so other columns
may have any name. Empty input produces an empty result, and text containing invalid UTF-8 is
processed like any other text. `jobs` applies the operators to the tables in a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: extraction, filtering, deduplication, formatting and packing.

Unless an operator documents otherwise, null text is treated as empty, duplicate rows are counted separately,
and empty input produces empty output. Extra input columns are passed through or ignored; a column is overwritten
only if its name matches an output column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

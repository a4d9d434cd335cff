"""Operators that prepare a text corpus for language model training. The rest of the library does not import them.

Unless documented otherwise, operators treat null text as empty, replace invalid UTF-8 with U+FFFD, handle null ids
like any other id, produce a separate result for each duplicate row, ignore unrelated columns, and return an empty
result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

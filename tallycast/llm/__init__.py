"""Text preprocessing for language-model training: filter, deduplicate, mix, count and pack.

In this package, a word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return, and null text is treated as empty. Operators take the names of their input
columns and ignore all other columns, regardless of name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

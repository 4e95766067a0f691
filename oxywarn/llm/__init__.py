"""Text corpus preparation for language-model training: extract, filter, deduplicate and pack.

Nothing else in the library depends on this subpackage. See its ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and models by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

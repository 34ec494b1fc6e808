"""Text preparation for language model training: filtering, deduplication, mixing and packing.

Each operator has its own module, and ``queries`` applies them to a folder of tables. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

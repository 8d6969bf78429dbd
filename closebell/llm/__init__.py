"""Text corpus preprocessing for language model training.

The operators take documents with a ``doc_id`` and a ``text``. Unless documented otherwise, null
text is treated as empty, null or duplicate ids are preserved, empty input produces empty
output, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

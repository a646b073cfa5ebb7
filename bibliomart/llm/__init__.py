"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: scoring, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. For this to work, task code
# must import names rather than modules and must not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Models trained on ratings and tags. Parameters that scale with the data are stored in tables."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

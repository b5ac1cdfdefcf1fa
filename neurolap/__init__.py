"""neurolap: race telemetry analytics for EEG-steered racing games on Apache Spark.

Every job is a plain ``DataFrame -> DataFrame`` transform keyed by race and seat, so the
same code answers one race or millions of races at once, in batch or in Structured
Streaming.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# The pandas functions handed to applyInPandas / applyInPandasWithState are shipped to the
# Python workers by value, so executors run them without neurolap installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

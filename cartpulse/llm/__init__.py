"""Text corpus preprocessing for language model training.

Operators take DataFrames, read only their documented columns and ignore the rest. Texts are
processed unsplit in batches of about 1 MB, so task memory depends only on the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language models: filtering, deduplication, mixing and packaging.

Nothing else in farelake depends on this package. Its task code is pickled by value and shipped with
each job, so executors need the third-party libraries but not farelake itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

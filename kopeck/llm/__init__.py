"""Preparing text for training language models: filtering, deduplication, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, plus ``lang`` and ``source`` where
documented. Reporting operators return ``doc_id`` and their results and ignore all other columns. Filtering operators
return the retained rows with every column unchanged, whatever its name. The rest of the library does not depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

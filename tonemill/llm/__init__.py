"""Web corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Nothing else in tonemill depends on this package. Its operators take and return DataFrames; ``queries``
applies each operator to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need numpy and pyarrow but not tonemill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

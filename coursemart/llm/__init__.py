"""Prepare text corpora for training language models: filter, deduplicate, mix, pack and shard.

Unless documented otherwise, each operator returns every input row once with its output columns
added. These overwrite input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

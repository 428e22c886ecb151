"""Prepare text for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They select only
the columns they need, so extra columns cannot cause name collisions. Null text is treated as empty.
"""

from pyspark import cloudpickle

import tarnhouse

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(tarnhouse)

"""Operators that turn a table of raw documents into training data for language models.

A document table has an integer `doc_id` column and a `text` column. Operators read other columns only when
explicitly specified, so additional columns may have any name.
"""

from pyspark import cloudpickle

import dropwise

# Serialize this package by value with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(dropwise)

"""Operators that prepare text corpora for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as an empty string;
- other columns pass through, except that an output column overwrites an input column of the same name;
- empty input yields an empty DataFrame with the usual output schema.

Several operators scan their input more than once, so pass them a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code from all submodules by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

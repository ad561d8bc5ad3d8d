"""Text corpus preparation for language model training: filter, deduplicate, mix, tokenize, shard and search.

Operators take documents with a `text` column, and a `doc_id` where they need one. Unless its docstring says
otherwise, an operator

- returns one row per input row, including duplicates, and no rows for an empty table;
- preserves every input column, including nulls, but overwrites any that shares a name with an output column;
- treats null text as an empty string, decodes invalid UTF-8 bytes as U+FFFD, and never truncates its input text.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

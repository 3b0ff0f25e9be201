"""Text corpus preparation for language models: filtering, deduplication, mixing, tokenization and search.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Document ids may be null or duplicated. A duplicate row counts as another copy of its document.
- Input columns may have any name. An output column replaces an input column of the same name.
- Intermediate results are written to `spark.checkpoint.dir`, so losing an executor reruns only its active tasks.

This package is pickled by value and shipped with its tasks, so it need not be installed on executors.
Functions that run on executors must therefore not depend on the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its operators share these rules:

* Texts are processed whole, however long they are. A null text counts as an empty one.
* A column that an operator adds replaces an input column of the same name. Its working columns
  have names that no input can have.
* An empty table gives an empty result with the usual columns.
* Intermediate tables go to the shared folder that ``spark.checkpoint.dir`` names, so a lost
  executor costs only its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

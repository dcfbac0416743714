"""Product analytics on Spark for an app with a news feed and a messenger.

The package is organized in layers, each building on the previous ones:

* ``functions``: column expressions.
* ``sources``: readers and writers.
* ``operators``: DataFrame transformations.
* ``plans``: batch ETL jobs.
* ``streaming``: streaming jobs that update tables from live logs.
* ``queries``: predefined analyses over a directory of the app's tables.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

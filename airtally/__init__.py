"""airtally: radio airplay analytics on Spark.

Batch and streaming jobs over logged radio plays, the JSON changelog of running play
counts, the versioned serving table of counts and the offset ledger of its consumers.
Every job is a DataFrame plan; see README.md for the list.
"""

import sys

from pyspark import cloudpickle

# Code that runs on executors (pandas UDFs, foreach writers, state functions) is
# shipped with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""trafficlens: network-traffic analytics and intrusion detection on Spark.

The package turns packet logs, raw capture frames, upload requests and account
activity logs into typed DataFrames and answers the questions a security team asks
of them: which sources flood, scan or send too many SYNs, how traffic is cut into
one-minute upload batches, which uploads were accepted and scored, what result an
account sees, and how the one-time-code sign-up flow behaved.

Layout:

* ``sources``   readers for tables, capture files, upload bodies, CSV logs, consoles
* ``functions`` column expressions (byte decoding, JSON truthiness, text formats)
* ``operators`` DataFrame-to-DataFrame building blocks (windows, detection, decoding)
* ``plans``     named jobs that read a table folder and return a result DataFrame
* ``streaming`` Structured Streaming forms of the detection, export and account jobs
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (Arrow batch scans) are shipped with the
# task by value, so executors need no separate install of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]

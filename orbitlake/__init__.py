"""orbitlake: Spark jobs for a near-Earth-object hazard classifier.

Landed API responses are flattened into keyed, event-time feature tables;
training sets, gradient-boosted models, batch scores and monitoring metrics
are built from those tables with the DataFrame, Spark ML and Structured
Streaming APIs.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions Spark sends to Python workers (pandas UDFs) are pickled with
    # their code, so workers need not have this package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

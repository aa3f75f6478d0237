"""Link crawled company websites to a business register, on Spark.

The package reads web-crawl archives and their index, extracts each site's
name and industry from its HTML, cleans monthly register extracts, joins the
two into a scored mapping table and checks the results with data-quality
queries.  Every step is a DataFrame transformation; Python runs only inside
Arrow-batched UDFs for HTTP and HTML decoding.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code inside pickled UDFs, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

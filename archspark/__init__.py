"""Spark jobs for running a large scientific file archive.

The package works on DataFrames of upstream file listings, bucket inventories,
a holdings ledger, index files, catalogs and station time series.  Every
operator takes and returns DataFrames, so Catalyst plans the whole job and the
work is spread over the cluster; Python runs inside tasks only for object
bytes (checksums, FITS headers) and for copy and delete side effects.
"""

__version__ = "0.1.0"

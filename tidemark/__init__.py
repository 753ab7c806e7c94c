"""tidemark: Spark DataFrame operators for the catalog of a large data lake.

The catalog records principals, hubs (access namespaces), datasets, their
numbered versions and lineage, registered partition directories with time
ranges, partition status reports and a listing of the lake's storage. The
operators answer catalog questions for every key at once (one key is just a
filter), validate and apply catalog changes in bulk, and reconcile the catalog
with the lake.
"""

from tidemark.catalog import Catalog, load_catalog

__all__ = ["Catalog", "load_catalog"]

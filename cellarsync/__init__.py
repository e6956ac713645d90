"""Catalog reconciliation on Spark.

Cleans an ERP stock extract, a web-shop export and the link table between
them, joins them into one catalog, computes revenue, scores unit prices and
splits products into premium and ordinary segments, with data-quality gates,
audit metrics and distributed exports.  Every step is a DataFrame operator, so
Catalyst plans the whole run and the work scales with the cluster.
"""

from cellarsync.operators.profiles import AUDITED, FIRST_SEEN, RANKED, Profile

__all__ = ["Profile", "RANKED", "FIRST_SEEN", "AUDITED"]

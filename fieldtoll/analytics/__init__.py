"""Loss and data quality reports, implemented as DataFrame transformations.

Unless documented otherwise, names are trimmed and upper-cased before comparison, duplicate records
are included, and a null or non-finite grand total counts as no loss.
"""

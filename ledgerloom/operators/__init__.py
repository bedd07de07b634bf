"""DataFrame transformations for scores, reports and checks, independent of paths and table names.

Throughout this package, account activity means outgoing transactions, string comparisons are exact, rows are
not deduplicated, and "now" is the maximum step in the data rather than wall-clock time.
"""

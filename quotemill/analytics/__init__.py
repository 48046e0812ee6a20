"""Reports on the staged quotes: applications, customers, the loan book and top-up series.

Staging may contain duplicate rows; these do not affect a report unless its documentation says
otherwise. String comparisons are exact.
"""

"""Exact (non-approximate) reports on volume, codes, readmissions, revenue, stays and people.

Star schema reports accept either a warehouse or the normalized tables as their source, and cover
only loadable encounters. Reports on the normalized tables cover every row that matches their
joins.
"""

"""Data quality checks.

Each check returns its violations labelled by ``check_name``, so a valid table yields no rows.
Checks reimplement their rules from the input tables. They never import the build's logic or read
its parameters, because a check that shares logic with the build would also share its bugs.
"""

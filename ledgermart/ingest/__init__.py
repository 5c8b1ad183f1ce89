"""Parse raw CSV lines into validated, typed records.

A *delivery* (``table_name``, ``batch_no``) is the set of input files for one load. All steps operate
on a DataFrame of undecoded lines, so even a single large file is distributed across the cluster.
"""

"""A class-weighted random forest whose trees are stored as table rows.

`binning` quantizes the features to bytes, and `training` grows the trees in a series of Spark jobs. `pieces` contains
the task-level operations on a partition of a node's rows, and `splitting` selects splits. `voting` makes predictions
with a stored forest.
"""

"""Business metrics computed from the warehouse.

`by` lists the dimension columns for a metric. If the result has slice_by and slice_value, each
dimension is aggregated separately, in a single pass. Otherwise the columns form a composite
grouping key and keep their names.
"""

"""Inserts, updates, key changes and deletes implemented as batch transformations.

A batch has one write per row, ordered by its unique `seq` column. Each write type has a `vet_*`
function that validates the rows and adds `outcome` and `reason` columns, and an `apply_*`
function that converts the accepted rows into `Changes`. `pledgelake.plans` persists the results.
"""

"""DataFrame transformations for any table with a binary target.

They are independent of the campaign schema. By convention the target is a 0/1 column named `label`, a
model's output is a double named `score`, and `by` lists grouping columns, with each group processed separately.
"""

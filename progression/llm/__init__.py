"""Training-data preparation: filters, near-duplicate removal, mixing and packing.

Every module holds one operator that works on any DataFrame with the columns
named in its docstring; ``queries`` applies each of them to the tables of a data
folder.  Nothing else in the library imports this sub-package.
"""

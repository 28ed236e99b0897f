"""Transformations and reports, each a function from DataFrames to a DataFrame.

`admissions` has one row per admission, and patients are identified by exact `name`. Duplicate rows are
counted and strings are compared exactly, unless a function says otherwise. Sorted reports treat null as
the largest value.

Patients, doctors and hospitals are assumed to grow in cardinality with the data and may be heavily skewed.
Calendar dates and categorical values (conditions, medications, insurers) are assumed to have bounded
cardinality, so a window may run over one row per date or per category.
"""

"""Business rules and analyses, implemented as DataFrame transformations.

Operators never read the system clock or access the files in a listing. Most only build a query
plan, but some eagerly count keys to detect skew or materialise an intermediate table.
"""

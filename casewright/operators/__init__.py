"""DataFrame-to-DataFrame transformations.

Analyses take ``by``, the grouping columns that split rows into *scopes* (e.g. a product, a file, or a country and
year). Each scope is analysed independently; ``by=()`` treats all rows as one scope. Null is a valid grouping value.
"""

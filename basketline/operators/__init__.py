"""DataFrame-to-DataFrame operators. They do not read source data or modify stored tables.

There are three common grains. *Quotes* have one row per shop offer. *Prices* have one row per ``dt`` and
``product_id``, so a product has at most one per day and a window partitioned by product is always small.
*Weights* have one row per entry of the product list.
"""

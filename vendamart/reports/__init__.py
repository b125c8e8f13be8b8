"""The thirteen analytical reports.

Column names and labels are in Italian, as report users expect. The fact table's grain is one row
per item, payment and review: `numero_ordini` counts fact rows except in `basket_sizes`, and an
item's price is counted once per payment and review of its order. Nulls sort as the largest value.
"""

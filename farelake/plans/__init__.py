"""Jobs that move data through the lake. They exchange data only through persisted datasets.

Every job can be rerun after a failure at any point and will complete the remaining work.
"""

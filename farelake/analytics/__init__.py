"""Core analytics for revenue, demand, routes and the fleet.

Each analysis aggregates valid trips into a table whose size depends on the number of time periods
and locations, not on the number of trips. Windows and joins run only on that aggregate.
"""

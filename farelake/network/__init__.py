"""Graph algorithms on the trip network, with locations as vertices and routes as edges.

Trips are aggregated once to one row per route. Each algorithm then iterates on that table with
joins and aggregations, truncating its lineage through the shared checkpoint directory.
"""

"""Entry points for running the network analyses on a lake or a table export."""

from pyspark.sql import DataFrame, SparkSession

from farelake.network.balancing import balance_flows
from farelake.network.catchments import find_catchments
from farelake.network.paths import find_fastest_paths, build_median_time_edges
from farelake.network.rank import compute_pagerank
from farelake.operators.zones import deduplicate_zones
from farelake.sources.inputs import Data, open_source


def zone_fastest_paths(spark: SparkSession, data: Data) -> DataFrame:
    """Return the travel-time matrix, including location pairs with no direct trips."""
    return find_fastest_paths(build_median_time_edges(open_source(spark, data).trips()))

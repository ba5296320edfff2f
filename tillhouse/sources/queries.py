"""Pre-load validation of the CSV delivery at ``location``."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.locations import open_delivery
from tillhouse.sources.warehouse import Warehouse

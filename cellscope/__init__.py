"""cellscope: Spark-native analytics over mobile-network sightings.

A sighting says "device U was seen at cell C at time T". The library
thins sightings, places cells in municipalities with a distributed
point-in-polygon join, loads four warehouse tables and answers activity
and population questions about them. Every step is a plain
``DataFrame -> DataFrame`` function or a Spark job over those functions.
"""

__version__ = "0.1.0"

DEFAULT_DAY = "2024-10-01"
DEFAULT_COUNTRY = "EE"

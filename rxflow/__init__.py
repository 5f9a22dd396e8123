"""rxflow: a Spark-native warehouse for pharmacy stock, procurement and sales events.

Raw broker deliveries are parsed, validated, deduplicated and quarantined into
Silver; Silver is staged, joined to type 2 dimensions and appended to monthly
fact partitions; views, quality checks, command-log replays and observability
reports are DataFrame operators over those layers.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""flowlens: network-flow intrusion analytics on Spark.

Flows arrive as replay CSV lines or JSON messages. flowlens cleans them,
trains a random-forest traffic classifier, scores tables and streams with it,
and reports per-server traffic and attack rates, overloaded servers and
per-class accuracy. Every job is a DataFrame function planned by Catalyst.
"""

__version__ = "0.1.0"

"""cairn: dataset bundles, flight and clickstream analytics, and ledger ingest on Spark.

Every job is a DataFrame program: readers take explicit schemas, operators are
``DataFrame -> DataFrame`` functions, and the workload modules in
:mod:`cairn.plans` compose them into the shipped queries.
"""

__version__ = "0.1.0"

"""tessera: Spark-native jobs for relational analytics, event streams and
web-corpus preparation (cleaning, filtering, deduplication, decontamination).

Every job is a DataFrame plan: it reads Parquet tables from a folder, lets
Catalyst push filters and prune columns, and shuffles only on the keys its
joins and aggregations need.
"""

__version__ = "0.1.0"

"""wordloom: text analytics for crawl corpora on Apache Spark.

Featurizing (hashed and learned-vocabulary TF-IDF), cosine search,
near-duplicate detection, corpus statistics, classifiers and embeddings,
and streaming jobs over arriving crawl data, all as Spark plans.
"""

__version__ = "0.1.0"

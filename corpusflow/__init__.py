"""corpusflow: corpus analytics on Spark.

Merges and labels transcript collections, cleans transcripts and markup,
weights terms with TF-IDF and BM25 over one shared vocabulary, finds similar
documents, clusters them, scores clusterings against known labels and lays
documents out in two dimensions. Every operator is a function from
DataFrame to DataFrame (or Column to Column) built on Spark SQL and MLlib.
"""

__version__ = "0.1.0"

"""ludus: implicit-feedback recommendation analytics on Spark.

The package turns raw game-store data (user libraries with playtime, a game
catalog, an API event stream, published embeddings and experiment logs) into
cleaned interaction tables, content features, user profiles, training pairs,
recommendations, offline evaluation metrics, experiment summaries and
streaming profile updates.  Every job is a DataFrame transformation, so
Catalyst and adaptive execution choose the physical plan.

Layout:
    sources/    table readers with declared schemas, raw text and CSV readers
    functions/  column expressions (text rules, hashing, vectors)
    operators/  DataFrame -> DataFrame building blocks, one module per area
    plans/      the jobs and queries, each a function of (spark, root)
    streaming/  Structured Streaming jobs over the event stream
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""Patient homelessness-risk analytics on Spark.

The package turns raw clinical tables (patients, encounters, diagnoses,
medications, labs, social-determinant flags and notes) into per-patient
features and forward-looking labels, trains and applies a random-forest risk
model, and retrieves each patient's most relevant notes by vector similarity to
assemble cited summaries.  Every step is a DataFrame, Spark SQL or MLlib job.

Subpackages:

* ``sources``   typed table reading, ingestion, defaults and sinks
* ``functions`` column expressions and small per-row helpers (dates, bands,
                text rendering, the hashed bag-of-words encoder)
* ``operators`` DataFrame -> DataFrame building blocks (per-patient
                aggregates, labels, model stages, retrieval, summaries)
* ``plans``     end-to-end jobs that read tables from a folder and return the
                result DataFrame
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""Patient-cohort extraction, hydration and refresh of FHIR R4 records on Spark.

Every operation is a DataFrame (or Structured Streaming) job over landed records:
``functions`` holds column expressions, ``sources`` readers and writers, ``operators``
the table-to-table operations, ``plans`` the end-to-end jobs over a folder of tables and
``streaming`` the incremental stream.
"""

__version__ = "0.1.0"

"""wardline: clinical data pipelines on Apache Spark.

Ingests FHIR export files and store change notifications, routes resource
changes into business event topics, and computes claims, cohorts, risk
scores, pathway metrics and analytic marts over a relational clinical export.
Every operator is a plain ``DataFrame -> DataFrame`` function; jobs that read
tables take the folder that holds them as an argument.
"""

__version__ = "0.1.0"

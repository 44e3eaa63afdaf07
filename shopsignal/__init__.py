"""Web-session analytics and purchase-propensity modelling on Spark.

Subpackages:

- ``sources``: declared-schema readers, the session store loader and the
  export-feed ingest;
- ``functions``: shared column expressions;
- ``operators``: reusable distributed operators (unnesting, ranking, ROC AUC,
  sketches, resampling);
- ``plans``: the analytical, feature, model and targeting jobs;
- ``streaming``: Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"

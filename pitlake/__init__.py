"""pitlake: point-in-time feature engineering and transfer anomaly scoring on Spark.

Two families of jobs share one set of building blocks:

* a student feature store that cleans raw extracts (enrollment, courses,
  assessments, billing, withdrawals, schedule, absences) and builds
  period-end and weekly snapshots of features per student;
* a bank-transfer anomaly scorer that derives trailing-window behaviour
  features per payer and payee and scores transfers with an isolation
  forest, in batch or with Structured Streaming.

Every job is a lazy ``DataFrame -> DataFrame`` plan built from Spark SQL
built-ins; Python workers (Arrow batches) are used only for the forest.
"""

__version__ = "0.1.0"

"""Cohort retention analytics on Spark.

From an app's event log and account tables, build daily signup cohorts, label who is
active N days later, compute first-day behaviour and click-path features, clean and
encode them, segment users and train and apply churn models.  Every operator is a
``DataFrame -> DataFrame`` function; column names, event names, category lists and
thresholds are parameters with the project's values as defaults.
"""

KEY = ["user_id", "cohort_date"]

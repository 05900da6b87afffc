"""Feature stages, learners, validation, tuning and experiment tracking on Spark ML."""

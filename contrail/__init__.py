"""contrail: Spark-native analytics for crowd-labelled customer feedback.

The package ingests raw CSV exports of crowd judgments, stores them as a typed table,
scores texts with a lexicon-and-phrase sentiment classifier, measures the classifier
against gold labels, and computes the dashboard reports (delay mentions, complaint
reasons, country shares, annotator trust) as lazy DataFrame plans.

Nothing here creates a Spark session or runs an action on import.
"""

__all__ = ["schema", "session"]

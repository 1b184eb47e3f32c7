"""Training, tuning, feature selection and explainability for credit default models.

Training tables have a unique integer ``row_id``, a 0/1 ``label`` and numeric features. Every fitted
model is a Spark ML stage that adds ``score``, the probability of default, and ``prediction``.
"""

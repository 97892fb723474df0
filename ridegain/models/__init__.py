"""Counterfactual models that use organic activations to predict managed activations had there been no launch.

Every function processes multiple weekly series at once, keyed by the `by` columns. Each series has the
columns `week`, `managed` and `organic`, and at most one row per week.
"""

"""spinlens: player-activity analytics for betting games on Spark.

From per-player daily extracts it computes active players and betting
metrics, cohort retention, first-day retention, churn and exit behaviour,
player segments, checks that reconcile one extract against another, and the
summary marts a dashboard reads. Every game is handled in one distributed plan.
"""

__version__ = "0.1.0"

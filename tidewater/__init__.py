"""tidewater: trip analytics, marketing attribution and user-record streaming on Spark.

Every public function either maps DataFrames to DataFrames (``tidewater.plans``,
``tidewater.operators``, ``tidewater.functions``) or runs a whole job from table
paths (``tidewater.jobs``, ``tidewater.streaming``).
"""

__version__ = "0.1.0"

"""Ready-made queries over a folder of landed tables.

Every function here takes ``(spark, base)``, where ``base`` is a folder holding
``interaction_log``, ``content_changelog``, ``feature_log``,
``operator_metrics`` and ``lookup_requests`` as Parquet, and returns a
DataFrame. They compose the operators; none collects data to the driver.
"""

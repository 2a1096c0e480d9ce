"""Feature engineering over interaction logs, on Spark.

The package turns landed message logs (user interactions, a content-metadata
changelog and the feature log itself) into windowed machine-learning
features, serves the latest values, watches the health of the streaming job
and audits streamed values against a batch recomputation.

Layout:

* ``sources``    -- reading landed logs and decoding their JSON payloads.
* ``functions``  -- column expressions shared by every operator.
* ``operators``  -- ``DataFrame -> DataFrame`` transforms, batch or streaming.
* ``plans``      -- ready-made queries over a folder of landed tables.
* ``streaming``  -- Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"

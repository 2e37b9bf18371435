"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Operators take a :class:`~rimewatch.schema.SeriesSpec` and column names, which default to the sensor
fleet schema. Null, NaN and infinite measurements are all treated as missing.
"""

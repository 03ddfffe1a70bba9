"""Tables that several tests read."""

import os

from lendkit.sources.tables import read_applications


def applications(spark):
    return read_applications(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "applications.parquet"))

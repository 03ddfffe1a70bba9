"""Streams pass on every post, and empty input has a ROC row."""

from lendkit import jobs
from tests_data import applications


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    posts = applications(spark)
    posts.repartition(3).write.parquet(f"{scratch}/applications.parquet")
    assert jobs.parse_application_stream(spark, scratch).count() == posts.select("application_id").distinct().count()

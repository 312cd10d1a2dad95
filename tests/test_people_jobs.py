import pytest
from tests.conftest import rows_of


def test_only_one_json_object_is_valid(spark):
    from featurelab.sources import profiles

    # Made-up payloads for the test, most of them damaged on purpose.
    payloads = ['{"id":1}', ' {"id":2}\n', '{"id":5} {"id":6}', '{"id":5},{"id":6}', '{"id":5}] [{"id":6}', '{"id":5},"w":{"id":6}', "[1]", "7", "", '{"id":', "null"]
    df = spark.createDataFrame(list(enumerate(payloads)), "record_id bigint, payload string")
    assert [r.record_id for r in profiles.parse_profiles(df).where("valid").orderBy("record_id").collect()] == [0, 1]

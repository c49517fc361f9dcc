from driftload.functions.routing import (
    PRODUCTION,
    TEST,
    bucket_environment,
    infer_environment,
)
from tests.functions.evaluate import evaluate

EXPECTED_ENVIRONMENTS = {
    "ads-raw": PRODUCTION,
    "ads-TeSt-raw": TEST,
    "ads-latest": TEST,
    "ads-te\N{LATIN SMALL LETTER LONG S}t": PRODUCTION,
}


def test_bucket_name_containing_test_maps_to_test_environment(spark):
    assert (
        evaluate(spark, bucket_environment, EXPECTED_ENVIRONMENTS)
        == EXPECTED_ENVIRONMENTS
    )


def test_infer_environment_uses_only_last_path_segment():
    assert {
        name: infer_environment(f"/tests/{name}/") for name in EXPECTED_ENVIRONMENTS
    } == EXPECTED_ENVIRONMENTS

import json

from pyspark.sql import functions as F

from vintage.operators import extract
from vintage.sources.fetch import ReplayTransport, fetch_responses, land_responses


def test_fetch_land_decode(spark, tmp_path):
    good = json.dumps({"hourly": {"time": ["2020-01-01T00:00"], "temperature_2m": [1.0], "relative_humidity_2m": [2.0],
                                  "precipitation": [0.0], "wind_speed_10m": [3.0]}})
    # Responses made up for the test.
    transport = ReplayTransport({(1.0, 1.0): (200, good), (2.0, 2.0): (503, '{"error": true, "reason": "busy"}')})
    loc = spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0), ("C", 3.0, 3.0), ("D", None, 4.0)],
                                "city string, latitude double, longitude double")
    responses = fetch_responses(extract.build_requests(loc), transport, tasks=3, run_id=7)
    landed = land_responses(responses, f"{tmp_path}/responses")
    decoded = {r["city"]: (r["ok"], r["error"]) for r in extract.decode_responses(landed).collect()}
    assert decoded == {"A": (True, None), "B": (False, "http 503"), "C": (False, "timeout"), "D": (False, "http 400")}
    assert landed.select(F.countDistinct("response_id")).first()[0] == 4
    rows = extract.unzip_series(extract.decode_responses(landed)).collect()
    assert [(r["city"], r["temperature_2m"]) for r in rows] == [("A", 1.0)]

"""Update bodies that are nearly JSON, and UTC text in sessions with other time zones."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.functions.json import is_json_object, parse_json_record
from linkloom.functions.text import utc_text


def test_only_whole_json_objects_count(spark):
    bodies = {
        '{"recipe_id": 1} trailing': False,
        "{'recipe_id': 2}": False,
        '{"a": 1}, {"b": 2}': False,
        '{"a": 1}, "b": 2': False,
        "\t\t": False,
        "[1]": False,
        "": False,
        "{}": True,
        ' {"a": 1, "a": 2} ': True,
        '{"a": {"b": [1, "x"]}}': True,
        '{"a": 1}, 7': False,
        '{"a": 1},': False,
        '{"a": 1': False,
        '{"a": "]"}': True,
        "null": False,
        None: False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json_object(F.col("body"))).collect()} == bodies


def test_numbers_in_text_fields_keep_their_digits(spark):
    schema = T._parse_datatype_string("title string, note string, rating double")
    bodies = {
        '{"title": 1.50, "note": 1e3, "rating": 1.50}': ("1.50", "1e3", 1.5),
        '{"title":-0.10,"note":12345678901234567890123,"rating":2}': ("-0.10", "12345678901234567890123", 2.0),
        r'{"title": "a: 5, \"b\": 6.0", "note": "\\", "rating": null}': ('a: 5, "b": 6.0', "\\", None),
        '{"title": true, "note": {"x": 1.0}, "rating": "1"}': (None, None, None),
        '{"title": "' + "x 1 " * 50_000 + '", "note": 7}': ("x 1 " * 50_000, "7", None),
        '{"title": null}': (None, None, None),
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = df.select("body", parse_json_record(F.col("body"), schema).alias("r")).collect()
    assert {row.body: tuple(row.r) for row in found} == bodies


def test_values_of_another_type_are_null(spark):
    schema = T._parse_datatype_string("recipe_id bigint, rating double, date timestamp")
    df = spark.createDataFrame([('{"recipe_id": 3, "rating": "NaN", "date": 20200101}',)], "body string")
    assert tuple(df.select(parse_json_record(F.col("body"), schema).alias("r")).first().r) == (3, None, None)


def test_utc_text_in_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(1).select(*[utc_text(F.lit(f"2012-11-04 {t} UTC").cast("timestamp")) for t in ("05:30:00", "06:30:00.25")])
        assert tuple(times.first()) == ("2012-11-04 05:30:00", "2012-11-04 06:30:00.25")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

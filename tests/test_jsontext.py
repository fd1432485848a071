from pyspark.sql import functions as F

from shopstream.functions.jsontext import CORRUPT, exact_object_map, exact_object_maps, is_json_object, parse_struct


def test_only_a_single_json_object_is_accepted(spark):
    # Lines made up for this test, most of them broken on purpose.
    expected = {
        '{"a":1}': True, ' {"a":1} ': True, '{}': True, '{"a":"x } y {"}': True, '{"a":{"b":[1]}}': True,
        '{"a":"not a number"}': True, '{"a":1} xyz': False, '{"a":1}{"a":2}': False, '{"a":1} {"a":2}': False,
        '{"a":1},{"a":2}': False, '{"a":1}}': False, "{'a':1}": False, '{"a":1': False, '[{"a":1}]': False,
        '{"a":1},"x":2': False, '{"a":1,"after":2},"after":2} junk': False, '{"a":1},5': False, '{"a":1}]': False, '{"a":1},': False,
        '1': False, '': False, 'xyz': False, None: False,
    }
    lines = spark.createDataFrame([(line,) for line in expected], "line string")
    parsed = parse_struct(F.col("line"), f"a int, {CORRUPT} string")
    got = lines.select("line", is_json_object(F.col("line"), parsed).alias("ok")).collect()
    assert {r.line: bool(r.ok) for r in got} == expected


def test_numbers_keep_their_text(spark):
    # Lines made up for this test.
    values = {'1.10': '1.10', '1234567890123456.78': '1234567890123456.78', '12': '12', '-0.50': '-0.50', '1e3': '1e3', '"1.10"': '1.10',
              '0.30': '0.30', '12345678901234567890123': '12345678901234567890123', 'null': None, 'true': 'true',
              '"say \\"1.50\\", 2.50"': 'say "1.50", 2.50', '{"x":[1,"b"]}': '{"x":[1,"b"]}'}
    members = ",".join(f'"k{i}": {v}' for i, v in enumerate(values))
    lines = spark.createDataFrame([(f'{{"t":2.50,"m":{{{members}}},"l":[{{{members}}},{{}}]}}',), ('{"m":{"a":"' + "x 1.5 " * 20_000 + '","b":2.0}}',)], "line string")
    parsed = lines.withColumn("j", parse_struct(F.col("line"), f"m map<string,string>, l array<map<string,string>>, {CORRUPT} string"))
    first, second = parsed.select(exact_object_map(F.col("line"), "m", F.col("j.m")).alias("m"),
                                  exact_object_maps(F.col("line"), "l", F.col("j.l")).alias("l")).collect()
    assert [first.m[f"k{i}"] for i in range(len(values))] == list(values.values())
    assert first.l == [first.m, {}] and second.m["b"] == "2.0" and second.l is None

from reelscore.functions.documents import (
    get_artist_names,
    get_integer,
    get_string,
    get_typed_value,
    with_json_object,
)
from tests.support import make_df


def read(spark, column, texts):
    parsed_df = with_json_object(
        make_df(spark, "id int, text string", enumerate(texts)), "text", "doc"
    )
    return parsed_df.orderBy("id").select(column).toArrow().column(0).to_pylist()


def test_parses_only_a_single_valid_json_object(spark):
    valid = ['{"a": 1}', '  {"a": 1} \t', '{"b": "}", "a": 1}', '{"a":1,"b":{}}']
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    malformed += [
        '{"a": 1, "b": {}',
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": "}',
        "",
        "}",
        None,
    ]
    assert read(spark, get_integer("doc", "$.a"), valid + malformed) == [1] * len(
        valid
    ) + [None] * len(malformed)


def test_input_keys_do_not_collide_with_parser_sentinel(spark):
    texts = [
        '{"__end_of_text__": true, "a": 1}',
        '{"__end_of_text__": true, "a": 1} trailing',
    ]
    assert read(spark, get_integer("doc", "$.a"), texts) == [1, None]


def test_parses_empty_object(spark):
    df = make_df(
        spark,
        "text string",
        [("{}",), (" { } ",), ("{}{}",), ("{} }",), ("null",), ("7",)],
    )
    assert with_json_object(df, "text", "doc").filter("doc IS NOT NULL").count() == 2


def test_type_mismatch_returns_null(spark):
    values = [
        "12",
        '"12"',
        "12.0",
        "1e1",
        "true",
        "null",
        "[12]",
        "3000000000",
        '"\\u00e9"',
    ]
    texts = [f'{{"a": {value}, "A": 5}}' for value in values]
    assert read(spark, get_integer("doc", "$.a"), texts) == [12] + [None] * 8
    assert read(spark, get_string("doc", "$.a"), texts) == [None, "12"] + [None] * 6 + [
        "é"
    ]


def test_type_mismatch_does_not_affect_sibling_values(spark):
    text = '{"n": "x", "items": [{"ms": 1}, {"ms": "2"}, 3, null, {}], "urls": {"a": "b", "c": 1}, "inner": 5}'
    schema = "struct<n:int,items:array<struct<ms:bigint>>,urls:map<string,string>,inner:struct<n:int>>"
    items = [{"ms": 1}, {"ms": None}, None, None, {"ms": None}]
    expected = {
        "n": None,
        "items": items,
        "urls": [("a", "b"), ("c", None)],
        "inner": None,
    }
    assert read(spark, get_typed_value("doc", "$", schema), [text]) == [expected]


def test_get_artist_names_handles_mixed_json_types(spark):
    cases = {
        '["A", {"name": "B"}, {}, 7, "", null, ["X"], {"name": 1}]': ["A", "B"],
        '{"name": "C"}': ["C"],
        '"D"': ["D"],
        '"[1]"': ["[1]"],
        '{"name": null}': [],
        "[]": [],
        "7": None,
        "null": None,
    }
    texts = [f'{{"artists": {artists_json}}}' for artists_json in cases]
    assert read(spark, get_artist_names("doc", "$.artists"), texts) == list(
        cases.values()
    )

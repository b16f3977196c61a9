"""Tests that run records are checked for well-formed JSON independently of their value types."""

from wakemap.sources.run_records import catalogue

CONFIG_JSON = '"config": {"visualization": {"zoom": 3, "bbox": [0, 0, 1, 1]}}'


def test_trailing_text_invalidates_record_but_wrong_type_only_nulls_field(spark):
    valid_json = f'{{"input_file": "in", {CONFIG_JSON}}}'
    # The malformed records are synthetic.
    expected = {
        f" {valid_json}\n": (True, "in"),
        f'{{"input_file": {{"a": 1, "a": 2}}, {CONFIG_JSON}}}': (True, None),
        f'{{"input_file": {{"b": {{"a": 1, "a": 2}}, "input_file": "inner"}}, {CONFIG_JSON}}}': (
            True,
            None,
        ),
        **{
            valid_json + suffix: (False, None)
            for suffix in (
                ',"x":1',
                ',"reached_end":true}',
                f",{valid_json}",
                "]",
                "}",
                "x",
            )
        },
    }
    runs_df = spark.createDataFrame(
        list(enumerate(expected)), "run_id long, run_record string"
    )
    assert [
        (row.usable, row.input_file) for row in sorted(catalogue(runs_df).collect())
    ] == list(expected.values())

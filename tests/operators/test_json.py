"""Compare both JSON readers with `json.loads` on generated and deliberately corrupted documents."""

import json
import random
import re

import pytest

from opsflow.operators import json_members, json_objects
from tests.support import collect_sorted_rows, table

SCALARS = r"""0 -0 7 -12 1.50 5.0 1e3 1E+400 99999999999999999999 9223372036854775807 NaN Infinity
              -Infinity true false null "" "7" "-3" "5:" ":5" "?" "{}" "[1]" "true" "a\"b" "\\"
              "\u007b" "é\n" "😀" "1.5" "end" """.split()
CORRUPTION_FRAGMENTS = [*"\"',:]}{1-.eN\\\t ", ',{"end":""}]}']
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


class NumberLiteral(str):
    """A JSON number preserved as its source text."""


def generate(rng: random.Random, depth: int = 0) -> str:
    if depth > 2 or rng.random() < 0.05 + 0.45 * depth:
        return rng.choice(SCALARS)
    values = [generate(rng, depth + 1) for _ in range(rng.randrange(4))]
    if rng.random() < 0.2:
        return f"[{', '.join(values)}]"
    members = ",".join(f'"{rng.choice("aabc:")}" :{value}' for value in values)
    return rng.choice(["", "", " "]) + "{" + members + "}\n"


def corrupt(rng: random.Random, document: str) -> str:
    offset = rng.randrange(len(document) + 1)
    return (
        document[:offset]
        + rng.choice(["", *CORRUPTION_FRAGMENTS])
        + rng.choice(["", document[offset:]])
    )


def parse(document: str | None) -> tuple[bool, object]:
    try:
        number_hooks = dict.fromkeys(
            ["parse_int", "parse_float", "parse_constant"], NumberLiteral
        )
        return True, json.loads(document, **number_hooks)
    except (TypeError, ValueError):
        return False, None


def member(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_text(value: object) -> str | None:
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def as_integer(value: object) -> int | None:
    is_int64 = (
        re.fullmatch(r"-?[0-9]+", as_text(value) or "")
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def as_string(value: object) -> str | None:
    return value if type(value) is str else None


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    valid_docs = [generate(rng) for _ in range(2500)]
    return [
        None,
        "",
        "{1:2}",
        *valid_docs,
        *(corrupt(rng, document) for document in valid_docs),
    ]


@pytest.fixture(scope="module")
def numbered(spark, texts):
    return table(spark, "place int, data string", list(enumerate(texts)))


def test_detects_json_validity_and_type(numbered, texts):
    actual = collect_sorted_rows(
        numbered.select("place", json_objects.json_kind("data"))
    )
    for (_, kind), document in zip(actual, texts, strict=True):
        is_valid, value = parse(document)
        assert kind == (
            JSON_TYPES.get(type(value), "number") if is_valid else None
        ), document


def test_extracts_typed_members(numbered, texts):
    parsed_df = json_members.read(
        numbered,
        "data",
        is_object=json_members.is_object(),
        has=json_members.has("b"),
        text=json_members.text("a"),
        string=json_members.string("a"),
        integer=json_members.integer_member("a"),
        deep_text=json_members.text("b.a"),
        deep_integer=json_members.integer_member("b.a.a"),
        strings=json_members.string_array_member("c"),
    )
    for (_, _, *actual), document in zip(
        collect_sorted_rows(parsed_df), texts, strict=True
    ):
        value = parse(document)[1]
        array_value = member(value, "c")
        assert actual == [
            isinstance(value, dict),
            isinstance(value, dict) and "b" in value,
            as_text(member(value, "a")),
            as_string(member(value, "a")),
            as_integer(member(value, "a")),
            as_text(member(value, "b.a")),
            as_integer(member(value, "b.a.a")),
            (
                list(map(as_string, array_value))
                if isinstance(array_value, list)
                else None
            ),
        ], document


def test_editing_preserves_other_members(numbered, texts):
    edited_col = json_objects.build_json_object(
        json_objects.entries_except("body", ["b", "c"]),
        json_objects.select_entries("body", ["b"], absent="none"),
        json_objects.entries(
            {"c": json_objects.quote_json_string("data"), "fixed": [False]}
        ),
    )
    objects_df = json_objects.with_parsed_object(numbered, "data", "body").dropna(
        subset="body"
    )

    def parse_with_number_literals(document: str) -> object:
        number_hooks = dict.fromkeys(
            ["parse_int", "parse_float", "parse_constant"], lambda n: ("n", n)
        )
        return json.loads(document, **number_hooks)

    actual = collect_sorted_rows(objects_df.select("place", edited_col))
    assert len(actual) > 1500
    for index, result in actual:
        expected = {
            "b": "none",
            **parse_with_number_literals(texts[index]),
            "c": texts[index],
            "fixed": [False],
        }
        assert parse_with_number_literals(result) == expected


def test_long_strings_are_not_truncated(spark):
    long_text = 'a "quoted" line\n' * 50_000
    df = table(
        spark, "data string", [(json.dumps({"x": float("nan"), "essay": long_text}),)]
    )
    parsed_df = json_members.read(df, "data", essay=json_members.text("essay"))
    assert collect_sorted_rows(parsed_df, "essay") == [(long_text,)]

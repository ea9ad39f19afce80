"""Test PII detection against a regex reference, and bootstrapping. All addresses, numbers and keys are fictitious."""

import random
import re

import pytest

from creditmill.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [
            (*match.span(), kind)
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ],
        key=lambda span: span[0],
    )


def test_validated_entities_match_regex_reference(spark):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "𝒳",
        "\n",
        "0",
        "25",
        "256",
        "4111 1111 1111 1111",
        "x@y.z",
        "1.2.3",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "00000000000001.2.3.4.5",
        "1" * 20_000,
        "1.1.1.1 " * 2000,
        "a@" + "b." * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    actual = sorted(
        find_personal_data(make_documents(spark, enumerate(texts)), iterations=0)
        .select("doc_id", "spans")
        .collect()
    )
    assert [
        [span[:3] for span in spans if span.kind in BASE_KINDS] for _, spans in actual
    ] == list(map(plain_search, texts))


@pytest.fixture(scope="module")
def discovered(spark) -> dict[str, str]:
    """Map detected values to kinds. Seed accounts bootstrap a context, then a format that matches in new contexts."""
    texts = [f"my account no. {7100000 + n} is new" for n in range(12)]
    texts += [f"his account no. QX-{n}-7Z was closed" for n in range(100, 112)]
    texts += [
        "see QX-555-7Z today",
        *[f"in {1900 + n}-{2000 + n} it rained" for n in range(30)],
    ]
    texts += [f"please ring +1 555 010 01{n} soon" for n in range(10, 22)] + [
        "please ring 555-0199 soon"
    ]
    texts += [
        f"the {value} and"
        for n in range(9)
        for value in (f"u{n}@example.com", f"192.0.2.{n}")
    ] + ["the 2024-01-01 and"]
    seeds_df = make_df(
        spark,
        {"value": "string", "kind": "string"},
        [(str(7100000 + n), "account") for n in range(12)],
    )
    rows = find_personal_data(
        make_documents(spark, enumerate(texts)), seeds_df
    ).collect()
    return {
        row.text[span.start : span.end]: span.kind for row in rows for span in row.spans
    }


def test_patterns_discover_identifiers_over_two_iterations(discovered):
    assert discovered["555-0199"] == "learned_phone"
    assert discovered["QX-105-7Z"] == discovered["QX-555-7Z"] == "learned_account"


def test_ambiguous_or_unmatched_contexts_yield_no_identifiers(discovered):
    assert not {"2024-01-01", "1910-2010"} & set(discovered)


def test_redaction_masks_spans_and_preserves_other_data(spark, as_if_large):
    rows = [
        (1, "𝒳 jo@example.com, +4111 1111 1117."),
        (1, 'token = "abcdefghijklmnopq"'),
        (2, None),
        (3, "Version 4.0"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, *[(None, "192.0.2.1")] * 2])
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars", "spans") == [
        *[(None, "[IP]", 4, "theirs")] * 2,
        (1, 'token = "[SECRET]"', 18, "theirs"),
        (1, "𝒳 [EMAIL], [PHONE].", 19, "theirs"),
        (2, None, None, "theirs"),
        (3, "Version 4.0", 11, "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(make_documents(spark, [])).isEmpty()

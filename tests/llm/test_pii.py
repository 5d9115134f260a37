"""Tests for base PII spans against reference regexes, weakly supervised detection and redaction.

All names, addresses, numbers and credentials in these tests are synthetic.
"""

import random
import re

import numpy as np
import pytest

from rollbook.llm.pii import add_pii_spans, redact_pii
from rollbook.llm.weak_labels import estimate_accuracies, train_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_PII_RULES[kind][1](match[0])
    ]


RNG = random.Random(16)
FUZZ_FRAGMENTS = [
    *"@@..--++ ()_a🙂\n",
    "b.c",
    "0",
    "00255",
    "256",
    "1.2",
    "10.0.",
    "4111 1111",
    "41111111",
    "11111111",
    "+49",
]
FUZZ_TEXTS = [
    "".join(RNG.choices(FUZZ_FRAGMENTS, k=RNG.randint(1, 300))) for _ in range(600)
]
EXTRA_PII_CASES = {
    "Write to jo.ann [at] mail [dot] example [dot] org.": (
        "mailbox",
        "jo.ann [at] mail [dot] example [dot] org",
    ),
    "Please call me at (415) 555-0132 today.": ("telephone", "(415) 555-0132"),
    "Her SSN is 123-45-6789.": ("ssn", "123-45-6789"),
    "Pay to GB82 WEST 1234 5698 7654 32 soon.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "They moved to 12 Madeup Street in May.": ("address", "12 Madeup Street"),
    "Set password=abc123def456ghi now.": ("secret", "abc123def456ghi"),
    "Dear Jane Madeup, welcome.": ("name", "Jane Madeup"),
    "A letter from John Madeup came.": ("name", "John Madeup"),
}
PII_FREE_TEXTS = [
    "Released under the General Public License, version 3.",
    "See commit 3f2a9c81d7e64b05 and order 123-45-0000.",
    "It grew from 100 200 300 to 999.1.1.1 on 2021-03-04.",
    "Anna Anna Anna Anna Anna Anna",
    *(generate_prose(RNG, 10) for _ in range(20)),
]
PATHOLOGICAL_TEXTS = [
    "a" * 300_000 + "@",
    "7" * 300_000,
    "1 " * 200_000,
    "x@y" + ".z" * 100_000,
    "é 1.1.1.1 " * 5_000,
]


@pytest.fixture(scope="module")
def spans(spark) -> dict[str | None, list]:
    texts = [
        *FUZZ_TEXTS,
        *EXTRA_PII_CASES,
        *PII_FREE_TEXTS,
        *PATHOLOGICAL_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a@b.c")]
    annotated_rows = add_pii_spans(documents(spark, rows)).collect()
    assert len(annotated_rows) == len(rows)
    return {row.text: row.spans for row in annotated_rows}


def test_base_spans_match_reference_rules(spans):
    for text in [*FUZZ_TEXTS, *EDGE_CASE_TEXTS, *PATHOLOGICAL_TEXTS[2:], "a@b.c"]:
        assert [span[:3] for span in spans[text] if span.base] == find_reference_spans(
            text
        )
    assert {
        kind for text in FUZZ_TEXTS for kind, _, _ in find_reference_spans(text)
    } == set(REFERENCE_PII_RULES)
    assert spans[PATHOLOGICAL_TEXTS[0]] == spans[PATHOLOGICAL_TEXTS[1]] == []


@pytest.mark.parametrize("text", EXTRA_PII_CASES)
def test_classifier_detects_additional_pii_types(spans, text):
    assert [(span.kind, text[span.start : span.end]) for span in spans[text]] == [
        EXTRA_PII_CASES[text]
    ]


def test_pii_free_texts_have_no_spans(spans):
    assert [text for text in PII_FREE_TEXTS if spans[text]] == []


def test_redaction_merges_overlaps_without_python_udfs_or_shuffles(spark):
    texts = [
        "🙂 a@b.org, 1.2.3.4!",
        "at 10.0.0.1@host.example end",
        "+1 (202) 555-0100",
        "nothing",
        "",
        None,
    ]
    input_df = documents(spark, enumerate(texts))
    redacted_df = redact_pii(input_df)
    expected = ["🙂 [EMAIL], [IP]!", "at [EMAIL] end", "[PHONE]", "nothing", "", None]
    assert [
        row.text for row in sorted(redacted_df.collect())
    ] == expected and redacted_df.columns == input_df.columns
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_long_contact_list_is_fully_redacted(spark):
    (row,) = redact_pii(
        documents(spark, [(1, "Dear Jane Madeup, jane@example.org\n" * 20_000)])
    ).collect()
    assert row.text.splitlines() == ["Dear [NAME], [EMAIL]"] * 20_000


def test_empty_input_returns_no_spans(spark):
    assert add_pii_spans(documents(spark, [])).collect() == []


def test_weak_supervision_recovers_accuracies_and_learns_informative_feature():
    rng = np.random.default_rng(17)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    features = np.hstack([true_labels, rng.choice([-1, 1], true_labels.shape)])
    patterns, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )
    estimated = estimate_accuracies(
        patterns[:, :4], counts, np.full(4, 0.8), known=np.zeros(len(counts))
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)
    signal_weight, noise_weight = train_classifier(
        patterns[:, :4], patterns[:, 4:], counts, estimated
    )[4:]
    assert signal_weight > 0.1 > 0.03 > abs(noise_weight)

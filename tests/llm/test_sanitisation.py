"""Tests for redacting PII and disclosing terms. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest

from civitally.llm.identifiers import find_identifiers
from civitally.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    find_personal_data,
    sanitise,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def passes_luhn(digits):
    return (
        sum(int(c) for n, d in enumerate(digits[::-1]) for c in str(int(d) << n % 2))
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, _: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, d: 16 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}


def test_identifiers_match_reference_regexes():
    rng, seen_kinds = random.Random(8), set()
    fragments = [
        *"@@..+ -(aé٣😀01",
        "255.",
        "256",
        "0007.",
        "1.2",
        "4111",
        "41111111",
        "a.b",
        "+4",
    ]

    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        assert find_identifiers(text) == expected, text
        seen_kinds.update(kind for kind, *_ in expected)

    assert seen_kinds == set(REFERENCE_RULES)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "@a", "+1 ", "a."])
def test_long_partial_matches_avoid_quadratic_runtime(unit):
    assert find_identifiers(unit * 300_000 + "@") == []


def make_cooccurrence_corpus():
    """Build a corpus where one email address always co-occurs with the same town and occupation."""
    rng = random.Random(9)
    texts = [f"{generate_text(rng, 30)} quiet" for _ in range(200)]
    texts += [
        f"{generate_text(rng, 4)} Quillbury ADA@example.org zymurgist"
        for _ in range(12)
    ]
    texts += ["😀 The zymurgist, of Quillbury!"]
    texts += ["Copies of bob@example.org beside xylograph prove nothing"] * 20
    return list(enumerate(texts))


@pytest.mark.parametrize("is_huge", [False, True])
def test_redacts_disclosing_terms_even_when_entity_is_absent(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("small_limits")
    docs = documents(spark, make_edge_case_rows() + make_cooccurrence_corpus())
    replacements = {
        "Quillbury": "Qui…",
        "zymurgist": "[REMOVED]",
        r"\b\w{3}@example.org": "[EMAIL]",
    }

    def apply_replacements(text):
        for pattern, replacement in replacements.items():
            text = text and re.sub(pattern, replacement, text)
        return text

    sanitised_df = sanitise(docs)

    assert sanitised_df.dtypes == docs.dtypes
    assert collect_sorted_rows(sanitised_df) == collect_sorted_rows(
        (r[0], apply_replacements(r[1]), *r[2:]) for r in docs.collect()
    )


def test_disclosure_is_pointwise_mutual_information(spark):
    rows = make_cooccurrence_corpus()

    actual = find_disclosing_terms(documents(spark, rows)).collect()

    information = math.log2(len(rows) / 12)
    expected = pytest.approx((information + math.log2(12 / 13), information))
    assert [(row.disclosure, row.information) for row in actual] == [expected] * 3


def test_redacts_overlapping_spans_and_configured_names(spark):
    docs = documents(
        spark, [(1, "😀 +12.34.56.78 for ada LOVELL, not Adam"), (None, None)]
    )

    pii_df = find_personal_data(docs, SanitisationPolicy(names=("Ada", "Ada Lovell")))

    spans = [("ip", 3, 14), ("phone", 2, 14), ("name", 19, 29)]
    assert collect_sorted_rows(pii_df) == [
        (1, spans, "😀 [PHONE] for [NAME], not Adam"),
        (None, [], None),
    ]

from __future__ import annotations

import re
import string
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paycohort.llm.licences import (
    NOTICES,
    RESTRICTION_SCORES,
    SPDX_TAG,
    evaluate_postfix,
    scan_licences,
    build_scanner,
    to_postfix,
)
from tests.llm.support import make_df, add_conflicting_columns
from tests.support import to_sorted_tuples

scan = build_scanner()


@pytest.mark.parametrize(
    ("text", "expression", "restriction"),
    [
        ("Nothing to see: admit license, mit licensed, émit license", "", 0),
        ("Released under the MIT\n  License.", "mit", 0.1),
        ("the GNU Lesser General Public License", "lgpl", 0.5),
        (
            "Under the MIT License or, at your option, the GNU General Public License",
            "mit OR gpl",
            0.1,
        ),
        ("MIT License. Pictures: CC BY-NC 4.0. MIT License.", "mit AND cc-by-nc", 0.9),
        ("/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0", 0.2),
        (
            "é SPDX-License-Identifier: MIT OR GPL-3.0+ AND CC-BY-NC-4.0\nOR x",
            "MIT OR GPL-3.0+ AND CC-BY-NC-4.0",
            0.1,
        ),
        (
            "SPDX-License-Identifier: (MIT OR GPL-3.0+) and MPL-2.0",
            "(MIT OR GPL-3.0+) AND MPL-2.0",
            0.4,
        ),
        (
            "SPDX-License-Identifier: MIT AND AGPL-3.0 WITH Some-exception",
            "MIT AND AGPL-3.0 WITH Some-exception",
            0.6,
        ),
        (
            "SPDX-License-Identifier: CC0-1.0. All rights reserved.",
            "CC0-1.0 AND proprietary",
            1,
        ),
        ("SPDX-License-Identifier: LicenseRef-Own", "LicenseRef-Own", 0.9),
        ("SPDX-License-Identifier: GPL-2.0 AND (MIT OR", "GPL-2.0 AND MIT", 0.7),
        ("SPDX-License-Identifier:", "unknown", 0.9),
    ],
)
def test_parses_and_scores_licence_statements(text, expression, restriction):
    assert (scan(text)["expression"], scan(text)["restriction"]) == (
        expression,
        pytest.approx(restriction),
    )


def bracketed(inner):
    return st.tuples(inner, st.sampled_from(["AND", "OR"]), inner, st.booleans()).map(
        lambda parts: ("( {} {} {} )" if parts[3] else "{} {} {}").format(*parts)
    )


@settings(deadline=None)
@given(st.recursive(st.sampled_from(["mit", "mpl", "gpl", "agpl"]), bracketed))
def test_restriction_is_lowest_score_that_satisfies_expression(expression):
    def is_satisfied(limit: float) -> bool:
        return eval(
            expression.lower(),
            {label: score <= limit for label, score in RESTRICTION_SCORES.items()},
        )

    terms = evaluate_postfix(to_postfix(expression.split()))
    assert terms.restriction == min(filter(is_satisfied, RESTRICTION_SCORES.values()))
    assert (
        scan(f"SPDX-License-Identifier: {terms.expression}")["restriction"]
        == terms.restriction
    )


TEXT_FRAGMENTS = [
    "MIT",
    "license",
    "Apache",
    "general public",
    "lesser",
    SPDX_TAG,
    "or",
    "AND",
    "WITH",
    *" \n_é\xa0():K",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS).flatmap(
            lambda fragment: st.sampled_from([fragment, f"{fragment} "])
        )
    ).map("".join)
)
def test_scanner_finds_every_phrase_occurrence(text):
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [phrase.split() for phrase in (*NOTICES, SPDX_TAG)]
    expected = [
        (i, " ".join(phrase))
        for i in range(len(words))
        for phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    assert (
        scan(text)["n_words"],
        sorted(match[:2] for match in scan(text)["matches"]),
    ) == (len(words), sorted(expected))


@pytest.mark.parametrize(
    "piece",
    ["(", "MIT OR ", "(MIT AND ", " mit license or ", f"Own-{{}} or\n{SPDX_TAG}: "],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    scan(f"{SPDX_TAG}: " + "".join(piece.format(n) for n in range(50_000)))
    assert time.process_time() - start_time < 10


def test_scan_licences_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, None, ""),
        (2, "a", "MIT license"),
        (2, "a", "MIT license"),
    ]
    scanned_df = scan_licences(
        add_conflicting_columns(
            make_df(spark, [*rows, (3, "a", "word " * 1_000_000 + "Apache License")])
        )
    )
    result_df = scanned_df.filter("score = 'theirs'").select("doc_id", "licences.*")
    expected = [
        (1, 0, [], []),
        (None, 0, [], []),
        (3, 1_000_002, [1_000_000], ["apache"]),
    ] + [(2, 2, [0], ["mit"])] * 2
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_words", "matches.word", "labels")
    ) == to_sorted_tuples(expected)
    assert scan_licences(make_df(spark, [])).count() == 0

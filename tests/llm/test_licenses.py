import math
import random

import numpy as np
import pyarrow as pa
import pytest

from gazeframe.llm import queries
from gazeframe.llm.license_templates import TEMPLATES, LicenseTemplate
from gazeframe.llm.licenses import MatchRules, TemplateMatcher, scan_licenses
from gazeframe.llm.words import ALPHANUMERIC, hash_shingles, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_words,
    generate_prose,
    with_colliding_columns,
)

# Sections of a BSD license notice with a fictitious copyright holder.
TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
 * Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
THIRD_CLAUSE = """
 * Neither the name of Example Labs nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY EXAMPLE LABS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL EXAMPLE LABS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""


def max_containment(words, template):
    doc_shingles, template_shingles = (
        list(zip(w, w[1:], w[2:])) for w in (words, template)
    )
    window_size = math.ceil(1.5 * len(template_shingles))
    return max(
        len(set(doc_shingles[i : i + window_size]) & set(template_shingles))
        for i in range(len(doc_shingles))
    ) / len(set(template_shingles))


def test_lsh_matches_brute_force_window_scan():
    rng = random.Random(3)
    templates = [generate_words(rng, n) for n in (3, 7, 12, 23, 44, 90)]
    matcher = TemplateMatcher(
        [LicenseTemplate("any", " ".join(words)) for words in templates], MatchRules()
    )
    n_matches = 0
    for _ in range(300):
        noisy_template = [
            word if rng.random() > 0.06 else "noise" for word in rng.choice(templates)
        ]
        words = (
            generate_words(rng, rng.randrange(150))
            + noisy_template
            + generate_words(rng, rng.randrange(150))
        )
        shingles, _ = hash_shingles(
            split_words(pa.array([" ".join(words)]), ALPHANUMERIC), 3
        )
        matches = matcher.find(shingles, np.isin(shingles, matcher.all_shingles))
        containments = {
            i: max_containment(words, template) for i, template in enumerate(templates)
        }
        assert {m.template: m.containment for m in matches} == {
            i: score for i, score in containments.items() if score >= 0.8
        }
        n_matches += len(matches)
    assert 100 < n_matches < 280


@pytest.mark.parametrize("jaccard", [0.1, 0.25, 0.8])
def test_band_count_is_minimal_for_target_miss_rate(jaccard):
    n_bands = MatchRules().n_bands(jaccard)
    band_miss_rate = 1 - jaccard**2
    assert band_miss_rate**n_bands <= 1e-4 < band_miss_rate ** (n_bands - 1)


def test_identifies_and_locates_every_builtin_template(spark):
    rng = random.Random(4)
    texts = [
        f"é😀 {generate_prose(rng, 40)}\n{template.text.upper()}\n{generate_prose(rng, 9)}"
        for template in TEMPLATES
    ]
    for row, template in zip(
        collect_sorted(scan_licenses(make_documents_df(spark, texts))),
        TEMPLATES,
        strict=True,
    ):
        (notice,) = row.licenses
        assert (notice.license, notice.containment) == (template.license, 1.0)
        assert row.text[notice.start : notice.end] == template.text.upper().rstrip(".")


def test_single_and_consecutive_bsd_notices_match_once_with_full_span(spark):
    bsd_2_clause = ("BSD-2-Clause", TWO_CLAUSES + DISCLAIMER)
    bsd_3_clause = ("BSD-3-Clause", TWO_CLAUSES + THIRD_CLAUSE + DISCLAIMER)
    truncated = ("BSD-3-Clause", TWO_CLAUSES + THIRD_CLAUSE)
    proprietary = ("LicenseRef-Proprietary", "All rights reserved.")
    cases = [
        [bsd_3_clause],
        [bsd_2_clause],
        [truncated],
        [bsd_2_clause, bsd_3_clause],
        [bsd_3_clause, bsd_2_clause],
        [proprietary, bsd_3_clause] * 7,
    ]
    texts = ["".join(text for _, text in case) for case in cases]
    for row, case in zip(
        collect_sorted(scan_licenses(make_documents_df(spark, texts))),
        cases,
        strict=True,
    ):
        actual = [
            (notice.license, row.text[notice.start : notice.end])
            for notice in row.licenses
        ]
        assert actual == [(name, text.strip(".\n")) for name, text in case]


def test_handles_edge_case_rows(spark):
    long_text = f"All rights reserved. {generate_prose(random.Random(5), 300_000)} Released under the MIT\nLicense"
    docs = with_colliding_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, "all rights", "reserved", long_text]
        )
    )
    scanned = scan_licenses(docs.union(docs))
    actual = [
        [notice.license for notice in row.licenses] for row in collect_sorted(scanned)
    ]
    assert actual == [[]] * (len(actual) - 2) + [["LicenseRef-Proprietary", "MIT"]] * 2
    assert_columns_preserved(scanned, "licenses")
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_rejects_template_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateMatcher([LicenseTemplate("MIT", "MIT License")], MatchRules())


def test_sample_corpus_licenses_match_text_markers(spark, study, corpus):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
    }
    markers |= {"LicenseRef-Proprietary": "All rights reserved", "MIT": "MIT License"}
    expected = [
        ",".join(name for name, marker in markers.items() if marker in doc["text"])
        for doc in corpus["documents"]
    ]
    assert [
        row.license_ids for row in collect_sorted(queries.license_scan(spark, study))
    ] == expected
    assert any(expected)


def test_detects_spdx_tags_and_older_creative_commons_notices(spark):
    notices = {
        "// SPDX-License-Identifier: MIT\nint main;": "MIT",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.": "CC-BY-SA-3.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 3.0 United States License.": "CC-BY-NC-3.0",
    }
    actual = [
        [notice.license for notice in row.licenses]
        for row in collect_sorted(scan_licenses(make_documents_df(spark, notices)))
    ]
    assert actual == [[spdx] for spdx in notices.values()]


def test_license_scan_query_matches_brute_force(spark, study, corpus):
    templates = [
        (template.license, alphanumeric_words(template.text)) for template in TEMPLATES
    ]
    for row, doc in zip(
        collect_sorted(queries.license_scan(spark, study)),
        corpus["documents"],
        strict=True,
    ):
        words = alphanumeric_words(doc["text"])
        shingles = set(zip(words, words[1:], words[2:]))
        candidates = [
            (name, tokens)
            for name, tokens in templates
            if not shingles.isdisjoint(zip(tokens, tokens[1:], tokens[2:]))
        ]
        reference_matches = {
            (name, containment)
            for name, tokens in candidates
            if (containment := max_containment(words, tokens)) >= 0.8
        }
        reported = {(notice.license, notice.containment) for notice in row.notices}
        assert {
            match for match in reference_matches if match[1] == 1
        } <= reported <= reference_matches and bool(reported) == bool(reference_matches)

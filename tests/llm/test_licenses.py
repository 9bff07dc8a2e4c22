"""Tests for the license scan against a brute-force comparison of all passages and templates."""

import random
import re
import textwrap
import time
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support.tables import assert_rows_equal
from typeshift.llm import jobs
from typeshift.llm.license_templates import ALL_RIGHTS_RESERVED_ID, TEMPLATES
from typeshift.llm.licenses import NEGATIONS, scan_licenses


def tokenize_words(text):
    words = re.findall(
        r"[^\W_]+(?:(?<=\d)\.\d+)?", text.lower().replace("licence", "license")
    )
    return [word.removesuffix(".0") for word in words]


def bigrams(words):
    return set(pairwise(words))


def find_license_matches(text, min_dice):
    """Yield (-dice, license, negated, shared bigram count, start, stop) per matching passage."""
    words = tokenize_words(text)
    max_length_ratio = (2 - min_dice) / min_dice + 1e-9
    template_features = []
    for name, template_words in (
        (name, tokenize_words(text)) for name, text in TEMPLATES
    ):
        required_words = {
            word
            for word in template_words
            if re.search(r"\d", word) or word in tokenize_words(name)
        }
        template_features.append(
            (
                name,
                bigrams(template_words),
                len(template_words) - 1,
                required_words,
                set(NEGATIONS) - set(template_words),
            )
        )
    boundaries = sorted(
        {
            0,
            *accumulate(
                len(tokenize_words(part)) for part in re.split(r"\n|[.!?;]\s", text)
            ),
        }
    )
    max_bigrams = max_length_ratio * max(features[2] for features in template_features)
    known_bigrams = set().union(*(features[1] for features in template_features))
    for start, stop in (
        (a, b) for a in boundaries for b in boundaries if 0 <= b - a - 1 <= max_bigrams
    ):
        if (passage_bigrams := bigrams(words[start:stop])) & known_bigrams:
            passage_words = set(words[start:stop])
            candidates = [
                (
                    -2 * n_shared / (len(passage_bigrams) + len(template_bigrams)),
                    name,
                    bool(passage_words & negations),
                    n_shared,
                )
                for name, template_bigrams, n_bigrams, required_words, negations in template_features
                if stop - start - 1 <= max_length_ratio * n_bigrams
                and required_words <= passage_words
                if (n_shared := len(passage_bigrams & template_bigrams))
            ]
            if candidates and -min(candidates)[0] >= min_dice:
                yield *min(candidates), start, stop


def select_best_matches(matches, is_better):
    def overlaps_majority(other, start, stop):
        return 2 * (min(stop, other[-1]) - max(start, other[-2])) > stop - start

    return [
        m
        for m in matches
        if not any(
            is_better(other, m) and overlaps_majority(other, *m[-2:])
            for other in matches
        )
    ]


def brute_force(rows, min_dice):
    matches_by_doc = defaultdict(list)
    denied_by_doc = defaultdict(set)
    for doc_id, text in rows:
        spdx_pattern = r"(SPDX-License-Identifier:) *([\w.-]+)"
        doc_matches, candidates = matches_by_doc[doc_id], [
            *find_license_matches(
                re.sub(spdx_pattern, r"\n\1 \2\n", text or ""), min_dice
            )
        ]
        candidates = select_best_matches(
            candidates, lambda a, b: a[1] == b[1] and a[0] < b[0]
        )
        candidates = select_best_matches(
            candidates, lambda a, b: (a[3], -a[0]) > (b[3], -b[0])
        )
        for neg_dice, name, negated, _, start, stop in candidates:
            if negated:
                denied_by_doc[doc_id].add(name)
            else:
                doc_matches.append(
                    (
                        name == ALL_RIGHTS_RESERVED_ID,
                        neg_dice,
                        name,
                        " ".join(tokenize_words(text)[start:stop]),
                    )
                )
    for doc_id, doc_matches in matches_by_doc.items():
        _, neg_dice, name, passage = min(doc_matches, default=(None,) * 4)
        license_columns = (
            tuple(sorted(names))
            for names in ({match[2] for match in doc_matches}, denied_by_doc[doc_id])
        )
        yield doc_id, name, neg_dice and -neg_dice, passage, *license_columns


def run_license_scan(spark, rows, **scan_options):
    results = scan_licenses(documents(spark, rows), **scan_options).collect()
    return [(*row[:-2], tuple(row.licenses), tuple(row.denied)) for row in results]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(0)
    texts = [generate_text(0, 20_000) + "\nAll rights reserved."]
    for seed, template in enumerate(TEMPLATES):
        words = template.text.split()
        words[(start := rng.randrange(len(words))) : start + rng.randrange(3)] = [
            "x"
        ] * (seed % 3)
        separator = rng.choice(["\n", "\n\n", "\n *\n", " "])
        texts.append(
            separator.join(
                [
                    generate_text(seed, seed % 9),
                    " ".join(words),
                    generate_text(seed, seed % 4),
                ]
            )
        )
    rows = with_edge_case_rows(texts) + [
        (3, "SPDX-License-Identifier: ISC"),
        (None, texts[0][-20:]),
    ]
    assert_rows_equal(
        run_license_scan(spark, rows, min_dice=min_dice), brute_force(rows, min_dice)
    )


def test_detects_wrapped_comments_and_ignores_mentions(spark):
    header = max((t.text for t in TEMPLATES if t.license == "GPL-2.0"), key=len)
    comment = textwrap.indent(textwrap.fill(header.upper(), 40), " * ")
    texts = [
        f"/* Some Program\n *\n{comment}\n *\n */\n{generate_text(0, 200)}",
        "Released under the MIT licence!\n(c) 2020 by some made-up author. All rights reserved.",
        "They asked whether the thing was released under the MIT License or under none at all.",
    ]
    actual = {
        doc_id: licenses
        for doc_id, *_, licenses, _ in run_license_scan(spark, [*enumerate(texts)])
    }
    assert actual == {
        0: ("GPL-2.0",),
        1: ("LicenseRef-All-Rights-Reserved", "MIT"),
        2: (),
    }


def test_detects_wrapped_notices_in_long_paragraphs(spark):
    """The prose and code surrounding the notices are synthetic."""
    filler = generate_text(0, 99).replace("\n", "")
    code = "\n".join(f"x{n} = f({n})" for n in range(99))
    notice = "This work is licensed under the GNU General Public License, version 3."
    cases = [
        (textwrap.fill(f"{filler}. {notice} {filler}", width), "GPL-3.0")
        for width in range(20, 60)
    ]
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MIT", "Apache-2.0"):
        header = max((t.text for t in TEMPLATES if t.license == name), key=len)
        cases.append(
            (
                f"{code}\n{textwrap.indent(textwrap.fill(header, 40), '# ')}\n{code}",
                name,
            )
        )
    actual = run_license_scan(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    expected = [(n, 1.0, (name,)) for n, (_, name) in enumerate(cases)]
    assert_rows_equal(
        [(doc_id, dice, licenses) for doc_id, _, dice, _, licenses, _ in actual],
        expected,
    )


def test_classifies_realistic_license_notices(spark):
    """The copyright holder's name is fictional."""
    bsd_two_clauses = """Copyright (c) 2011, Example Works
        All rights reserved.

        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:

        1. Redistributions of source code must retain the above copyright notice, this
           list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice,
           this list of conditions and the following disclaimer in the documentation
           and/or other materials provided with the distribution.
    """
    bsd_third_clause = """3. Neither the name of Example Works nor the names of its contributors may
           be used to endorse or promote products derived from this software without
           specific prior written permission.
    """
    lgpl_notice = """// This library is free software; you can redistribute it and/or
        // modify it under the terms of the GNU Lesser General Public
        // License as published by the Free Software Foundation; either
        // version 2.1 of the License, or (at your option) any later version."""
    negated_notice = (
        "This work is **not** licensed under the GNU General Public License, version 3."
    )
    cases = [
        (
            bsd_two_clauses + 'THIS SOFTWARE IS PROVIDED "AS IS".',
            "BSD-2-Clause",
            ALL_RIGHTS_RESERVED_ID,
        ),
        (bsd_two_clauses + bsd_third_clause, "BSD-3-Clause", ALL_RIGHTS_RESERVED_ID),
        (lgpl_notice, "LGPL-2.1"),
        ("This work is licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"),
        ("This work is licensed under CC BY-NC-SA 2.5.",),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "Apache-2.0", "MIT"),
        (
            "# SPDX-License-Identifier: (GPL-2.0-only WITH Some-note) AND ISC",
            "GPL-2.0",
            "ISC",
        ),
        ("SPDX-License-Identifier: Zlib",),
        ("No. Released under the MIT License.", "MIT"),
        (negated_notice,),
    ]
    actual = run_license_scan(spark, [(n, text) for n, (text, *_) in enumerate(cases)])
    expected = [
        (
            n,
            min(names, default=None),
            tuple(names),
            ("GPL-3.0",) * (text == negated_notice),
        )
        for n, (text, *names) in enumerate(cases)
    ]
    assert_rows_equal([(*row[:2], *row[-2:]) for row in actual], expected)


def test_scan_time_scales_linearly_with_text_length(spark):
    def time_scan(n_notices):
        text = (
            "a b\n" * 9 + "This work is licensed under the MIT License.\n"
        ) * n_notices
        start = time.perf_counter()
        assert run_license_scan(spark, [(1, text)])[0][-2] == ("MIT",)
        return time.perf_counter() - start

    assert 20 * time_scan(1_000) > time_scan(10_000)


def test_empty_input_returns_empty_result(spark):
    assert not run_license_scan(spark, [])


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_dir, capsys):
    jobs.license_scan(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )

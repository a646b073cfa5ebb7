"""Tests for license detection and inheritance in a synthetic source tree."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from bibliomart.llm.licenses import matching
from bibliomart.llm.licenses.matching import find_closest_templates
from bibliomart.llm.licenses.scan import scan_licenses
from bibliomart.llm.licenses.templates import NOTICES, builtin_templates, read_templates
from bibliomart.operators.frames import create_literal_df
from tests.comparing import assert_scalable
from tests.llm.corpora import collect_by_id, prose

FILES_SCHEMA = "doc_id long, path string, text string"


def make_source_with_header(notice: str) -> str:
    lines = [
        "Copyright (c) 2020 Made-Up Ltd. All rights reserved.",
        "",
        *textwrap.wrap(" ".join(notice.split()), 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\nprint(os.name)\n"


def test_detects_notices_and_inherits_from_nearest_license_file(spark, plans_of):
    long_gpl = f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{prose(1, 900)} license\n{prose(2, 900)} terms"
    files = {
        "LICENSE": (NOTICES["MIT"], "MIT", "LICENSE"),
        "setup.py": (None, "MIT", "LICENSE"),
        "lib/deep/er/x.py": ("", "MIT", "LICENSE"),
        "vendor/COPYING": (long_gpl, "GPL-3.0", "vendor/COPYING"),
        "./vendor//a/y.c": ("int main;", "GPL-3.0", "vendor/COPYING"),
        "vendored/z.c": ("She lost her driving licence in the park.", "MIT", "LICENSE"),
        "vendor/license.py": (
            "Released under the Frobnicator License.",
            "GPL-3.0",
            "vendor/COPYING",
        ),
        "odd/LICENCE.txt": ("Ask us first.", "NOASSERTION", "odd/LICENCE.txt"),
        "odd/w.c": ("int w;", "NOASSERTION", "odd/LICENCE.txt"),
        None: ("no notice", None, None),
    }
    licenses_by_text = {
        **{
            make_source_with_header(NOTICES[license_id]): license_id
            for license_id in NOTICES
        },
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        f"{prose(3, 100_000)}. Licensed under CC BY-NC 4.0. Kalo {prose(4, 50)}": "CC-BY-NC-4.0",
        f"{prose(5, 50)}\nThis work is licensed under the GNU General Public Licence, version 2.": "GPL-2.0",
    }
    files |= {
        f"vendor/{n}.py": (text, license_id, f"vendor/{n}.py")
        for n, (text, license_id) in enumerate(licenses_by_text.items())
    }
    rows = [(None, path, text) for path, (text, _, _) in files.items()]
    result = scan_licenses(
        create_literal_df(spark, rows * 2, FILES_SCHEMA).withColumn(
            "license", F.lit("mine")
        )
    )

    actual = Counter(
        (row.path, row.license, row.license_path, row.origin)
        for row in result.collect()
    )
    origins = {
        path: source and ("file" if source == path else "directory")
        for path, (_, _, source) in files.items()
    }
    assert actual == {
        (path, license_id, source, origins[path]): 2
        for path, (_, license_id, source) in files.items()
    }
    plans = plans_of(result)
    assert_scalable(plans)
    assert not re.search("Python|Pandas|Arrow", plans)


def test_all_builtin_templates_are_detected_and_inherited(spark):
    files = {"LICENSE": (NOTICES["MIT"], "MIT", "file")}
    for i, (license_id, text) in enumerate(builtin_templates(spark).collect()):
        files[f"{i}.txt"] = files[f"{i}/LICENSE"] = (text, license_id, "file")
        files[f"{i}.md"] = (
            f"{prose(i, 80)}\n\n{text}\n\n{prose(i + 1, 80)}",
            license_id,
            "file",
        )
        files[f"{i}/x.c"] = ("int x;", license_id, "directory")
    result = scan_licenses(
        create_literal_df(
            spark, [(None, path, file[0]) for path, file in files.items()], FILES_SCHEMA
        )
    )
    actual = {row.path: (row.license, row.origin) for row in result.collect()}
    assert actual == {path: file[1:] for path, file in files.items()}


def test_isolated_words_do_not_cause_false_positives(spark):
    licenses_by_text = dict.fromkeys(
        [
            "MIT",
            "Kalo. Mit. Senpa.",
            "2.1. Getting started",
            'version = "1.0"',
            "29 June 2007",
        ]
    )
    licenses_by_text |= {"GPL-3.0": "GPL-3.0", "CC0": "CC0-1.0"}
    files = [
        *(
            (f"{n}.txt", text, license_id)
            for n, (text, license_id) in enumerate(licenses_by_text.items())
        ),
        ("lib/LICENSE", "MIT", "MIT"),
    ]
    result = scan_licenses(
        create_literal_df(
            spark, [(None, path, text) for path, text, _ in files], FILES_SCHEMA
        )
    )
    assert {row.path: row.license for row in result.collect()} == {
        path: license_id for path, _, license_id in files
    }


@pytest.mark.parametrize("too_many_terms", [False, True])
def test_custom_templates_match_without_legal_keywords(
    spark, monkeypatch, too_many_terms
):
    if too_many_terms:
        monkeypatch.setattr(matching, "MAX_SCREEN_TERMS", 3)
    # Synthetic license in which no single paragraph reaches the similarity threshold.
    license_text = "\n\n".join(prose(seed, 12) for seed in range(8))
    templates = create_literal_df(
        spark, [("Own", license_text)], "license string, text string"
    )
    files = create_literal_df(
        spark,
        [(1, "a.c", f"{license_text}\n\nint x;"), (2, "b.c", "int x;")],
        FILES_SCHEMA,
    )
    assert {
        row.doc_id: row.license for row in scan_licenses(files, templates).collect()
    } == {1: "Own", 2: None}


def test_prefilter_keeps_all_passages_meeting_similarity_threshold(spark):
    templates = builtin_templates(spark)
    rng = random.Random(1)
    texts = []
    # Generate template variants that are truncated, repeated and padded with random words.
    for seed, row in enumerate(sorted(templates.collect()) * 4):
        words = row.text.split()[rng.randrange(3) :] * rng.choice([1, 1, 2, 3, 40])
        texts.append(
            " ".join(
                [*words, *prose(seed, 60).split()[: rng.choice([0, 2, 8, 20, 60])]]
            )
        )
    passages = create_literal_df(
        spark, list(enumerate(texts)), "passage long, text string"
    )
    best_matches = find_closest_templates(passages, templates).collect()
    for threshold in (0.3, 0.55, 0.9, 1.0):
        prefilter = matching.build_similarity_prefilter(templates, threshold)
        text = F.col("text")
        candidate_ids = set(
            collect_by_id(
                passages.where(prefilter.may_contain(text) & prefilter.may_match(text)),
                "passage",
            )
        )
        assert (
            set()
            < {row.passage for row in best_matches if row.similarity >= threshold}
            <= candidate_ids
            < set(range(len(texts)))
        )


def test_similarity_matches_reference_tfidf_cosine(spark, tmp_path):
    templates = {f"L{n}": prose(n, 30, "abc") for n in range(4)}
    passages = {n: prose(n, 12, "abcd") for n in range(2, 12)}
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def to_unit_vector(text: str) -> dict:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * math.log(5 / max(doc_freqs[term], 1))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * to_unit_vector(right).get(term, 0)
            for term, weight in to_unit_vector(left).items()
        )

    passages_df = create_literal_df(
        spark, passages.items(), "passage long, text string"
    )
    rows_by_id = collect_by_id(
        find_closest_templates(passages_df, read_templates(spark, str(tmp_path))),
        "passage",
    )
    for passage_id, text in passages.items():
        similarity, name = max(
            (cosine_similarity(text, template), name)
            for name, template in templates.items()
        )
        assert (rows_by_id[passage_id].license, rows_by_id[passage_id].similarity) == (
            name,
            pytest.approx(similarity, abs=1e-5),
        )


def test_empty_source_tree_has_no_licenses(spark):
    assert scan_licenses(create_literal_df(spark, [], FILES_SCHEMA)).collect() == []

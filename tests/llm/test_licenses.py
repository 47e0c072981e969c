"""Test license scanning against brute-force shingle containment of every template in every text."""

import re
from pathlib import Path
from random import Random

import pandas as pd
import pyarrow as pa

from creditloom.llm.license_notices import COMMON_TEMPLATES, Template
from creditloom.llm.licenses import BandingConfig, TemplateIndex, scan_licenses
from creditloom.llm.queries import document_licenses
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words
from tests.support.plans import plan_of


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text, templates):
    text_shingles = extract_shingles(text)
    template_shingles = [
        (template.license, extract_shingles(template.text)) for template in templates
    ]
    return {
        name: containment
        for name, shingles in template_shingles
        if (containment := len(shingles & text_shingles) / len(shingles)) >= 0.8
    }


def test_detects_edited_templates_of_any_length_at_any_offset():
    rng = Random(0)
    templates = [
        Template(f"own {n}", "restricted", " ".join(f"t{n}x{i}" for i in range(n)))
        for n in range(3, 90, 2)
    ]
    texts = []
    for _ in range(1500):
        notice = [
            word if rng.random() > 0.05 else "changed"
            for word in rng.choice(templates).text.split()
        ]
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(40))
                + notice
                + generate_words(rng, rng.randrange(40))
            )
        )
    actual = TemplateIndex(templates, BandingConfig()).scan(pa.array(texts)).to_pylist()
    expected = [brute_force_license_matches(text, templates) for text in texts]
    assert 700 < sum(map(bool, expected)) < 1400
    assert [
        {match["license"]: match["containment"] for match in matches}
        for matches in actual
    ] == expected


def test_distinguishes_similar_common_notices():
    texts = [
        f"Some words first.\n * {template.text.upper()} */ And after."
        for template in COMMON_TEMPLATES
    ]
    actual = (
        TemplateIndex(COMMON_TEMPLATES, BandingConfig())
        .scan(pa.array(texts))
        .to_pylist()
    )
    assert actual == [
        [{"license": name, "category": category, "containment": 1.0, "word": 3}]
        for name, category, _ in COMMON_TEMPLATES
    ]


def test_handles_edge_cases_and_two_notices_at_end_of_long_text(spark):
    long_text = (
        " ".join(generate_words(Random(0), 400_000))
        + "\nReleased under the MIT License. All rights\nreserved"
    )
    actual = scan_licenses(
        make_documents(spark, [*make_edge_case_rows(), (99, long_text)])
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) + 1
    for doc_id, licenses, category, _ in actual:
        expected = (
            (["All-Rights-Reserved", "MIT"], "proprietary")
            if doc_id == 99
            else ([], "none")
        )
        assert (licenses, category) == expected
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_scans_corpus_without_shuffle(spark, medium_dir):
    licenses_df = document_licenses(spark, medium_dir)
    docs = pd.read_parquet(Path(medium_dir, "documents.parquet"))
    expected = {
        doc_id: sorted(brute_force_license_matches(text, COMMON_TEMPLATES))
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    assert dict(licenses_df.select("doc_id", "licenses").collect()) == expected and any(
        expected.values()
    )
    assert "Exchange" not in plan_of(licenses_df)

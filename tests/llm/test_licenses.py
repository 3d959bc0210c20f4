import re
from itertools import combinations, pairwise
from random import Random
from textwrap import fill

import pytest

from crewledger.llm.license_templates import TEMPLATES, Template, read_templates
from crewledger.llm.licenses import scan_licenses
from crewledger.llm.queries import document_licenses
from tests.llm.support import (
    collect_by_key,
    documents,
    generate_text,
    collect_dicts,
    load_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_sample_dir

MIT_TEXT = next(template.text for template in TEMPLATES if template.license == "MIT")


def text_of(name):
    return next(template.text for template in TEMPLATES if template.license == name)


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def match_templates_brute_force(text):
    template_index = [
        (template.license, bigrams(template.text)) for template in TEMPLATES
    ]
    split_patterns = (r"\n[ \t\r]*\n", r"\n", r"\n|[.!?]\s")
    passages = {
        text,
        *(part for pattern in split_patterns for part in re.split(pattern, text)),
    }
    best_matches = (
        min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams in template_index
        )
        for passage_bigrams in map(bigrams, passages)
    )
    return sorted(match for match in best_matches if -match[0] >= 0.8)


def test_pruned_scan_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in load_sample_table("documents", "sf0.001")
    }
    results = collect_dicts(document_licenses(spark, get_sample_dir("sf0.001")))
    assert len(results) == len(texts) and any(row["license"] for row in results)
    for row in results:
        matches = match_templates_brute_force(texts[row["doc_id"]])
        assert row["licenses"] == sorted({name for _, name in matches})
        if matches:
            assert (-row["dice"], row["license"]) == matches[0]


def test_detects_verbatim_reworded_and_embedded_licenses():
    commented_license = "\n".join(
        f" * {line}" for line in MIT_TEXT.upper().splitlines()
    )
    cases = [
        (f"Copyright (c) 2020 Nobody\n\n{MIT_TEXT}", ["MIT"]),
        (commented_license, ["MIT"]),
        (
            f"{generate_text(900)}\n\n{MIT_TEXT.replace('any person', 'anyone')}\n\n{generate_text(900)}",
            ["MIT"],
        ),
        (f"{generate_text(100_000)}. Licenced under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        (
            "Licensed under CC BY 4.0.\nReleased under the ISC License!",
            ["CC-BY-4.0", "ISC"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        ("We argued about the MIT License and all rights for an hour.", []),
        (None, []),
        ("", []),
        ("\n\n . \n", []),
    ]
    result_df = scan_licenses(
        add_conflicting_columns(documents(text for text, _ in cases))
    )
    assert collect_by_key(result_df, "licenses") == {
        doc_id: names for doc_id, (_, names) in enumerate(cases)
    }


def test_detects_line_wrapped_and_multi_paragraph_licenses_in_long_texts():
    license_names = (
        "MIT",
        "ISC",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
        "Apache-2.0",
        "BSD-3-Clause",
    )
    cases = [(name, text_of(name)) for name in license_names]
    cases += [
        (name, fill(text_of(name), 30, break_long_words=False))
        for name in license_names
    ]
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        clauses = re.sub(r"\s(?=\d\. |THIS SOFTWARE IS)", "\n\n", text_of(name))
        cases.append((name, f"\n{clauses}\n"))
    docs_df = documents(
        f"{generate_text(900)}\n{text}\n{generate_text(900, 1)}" for _, text in cases
    )
    assert sorted(
        tuple(row.values()) for row in collect_dicts(scan_licenses(docs_df))
    ) == [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(cases)]


def test_distinguishes_adjacent_nested_and_repeated_licenses():
    bsd_text = text_of("BSD-3-Clause")
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    pairs = (
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["GPL-2.0", "LGPL-3.0"],
        ["GPL-3.0", "GPL-3.0"],
    )
    cases = [
        *(("\n".join(map(text_of, names)), sorted(set(names))) for names in pairs),
        (
            bsd_text.replace("\n2.", "\nAll rights reserved.\n2."),
            ["BSD-3-Clause", all_rights_reserved],
        ),
        (bsd_text + "\nand so on" * 20_000 + "\nthe end", ["BSD-3-Clause"]),
        ("All rights reserved.\n" * 20_000, [all_rights_reserved]),
    ]
    result_df = scan_licenses(
        documents(
            f"{generate_text(900)}\n{text}\n{generate_text(900, 1)}"
            for text, _ in cases
        )
    )
    assert collect_by_key(result_df, "licenses") == {
        doc_id: names for doc_id, (_, names) in enumerate(cases)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_best_match_equals_brute_force_over_all_line_spans(threshold):
    rng = Random(0)
    templates = [
        Template(name, " ".join(rng.choices("abcdef", k=9))) for name in "DCBA"
    ]
    fragments = [
        *(template.text for template in templates),
        *"abcdefuvwxyz",
        "a b a b a b",
    ]
    texts, expected = [], []
    for doc_id in range(200):
        words = " ".join(rng.choices(fragments, k=10)).split()
        text = "".join(
            word + rng.choice("  \n") for word in words if rng.random() < 0.9
        )
        lines = text.split("\n")
        spans = combinations(range(len(lines) + 1), 2)
        passages = (" ".join(lines[start:stop]) for start, stop in spans)
        template_index = [
            (template.license, bigrams(template.text)) for template in templates
        ]
        negated_dice, name = min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for passage_bigrams in map(bigrams, passages)
            for name, template_bigrams in template_index
        )
        texts.append(text)
        expected.append(
            (doc_id, name, -negated_dice)
            if -negated_dice >= threshold
            else (doc_id, None, None)
        )
    result_df = scan_licenses(documents(texts), templates, threshold=threshold)
    assert_rows(result_df.drop("licenses"), expected)


def test_handles_ties_duplicate_rows_and_null_keys():
    templates = [
        Template("B", "free for all"),
        Template("A", "Free for all!"),
        Template("C", ""),
    ]
    rows = [
        (1, "free for all"),
        (1, "free for all"),
        (None, "free for all use"),
        (2, "free for"),
    ]
    result_df = scan_licenses(
        make_df("doc_id long, text string", rows), templates
    ).drop("licenses")
    assert_rows(
        result_df, [(1, "A", 1.0), (1, "A", 1.0), (None, "A", 0.8), (2, None, None)]
    )


def test_handles_no_documents_or_no_templates():
    assert scan_licenses(documents([])).count() == 0
    assert collect_by_key(scan_licenses(documents([MIT_TEXT]), []), "license") == {
        0: None
    }


def test_reads_templates_from_folder(tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you like.")
    assert read_templates(str(tmp_path)) == [Template("Own-1.0", "Do as you like.")]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        scan_licenses(documents([]), threshold=0)

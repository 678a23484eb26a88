import random
import re
from itertools import combinations, pairwise

import pytest
import regex

from ringlift.llm import queries
from ringlift.llm.license_templates import TEMPLATES, LicenseTemplate
from ringlift.llm.licenses import scan_licenses
from ringlift.llm.tables import read_corpus
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows, get_physical_plan


def bigrams(text: str) -> set:
    return set(
        pairwise(
            regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licenc", "licens"))
        )
    )


TEMPLATE_BIGRAMS = [(name, bigrams(text)) for name, text in TEMPLATES]


def best_matching_spans(text: str, threshold: float) -> list[str]:
    segments = re.split(r"(?<=\n)|(?<=[.!?]\s)", text)
    candidates = []
    selected = []
    text_bigrams = bigrams(text)
    viable_templates = [
        b
        for _, b in TEMPLATE_BIGRAMS
        if 2 * len(text_bigrams & b) / (len(text_bigrams & b) + len(b)) >= threshold
    ]
    for start, end in (
        combinations(range(len(segments) + 1), 2) if viable_templates else ()
    ):
        a = bigrams("".join(segments[start:end]))
        candidates.append(
            (
                -max(2 * len(a & b) / (len(a) + len(b)) for b in viable_templates),
                end - start,
                start,
                end,
            )
        )
    for neg_score, _, start, end in sorted(candidates):
        if -neg_score >= threshold and all(
            end <= other_start or other_end <= start
            for other_start, other_end in selected
        ):
            selected.append((start, end))
    return ["".join(segments[start:end]) for start, end in selected]


def brute_force_license_match(text: str, threshold: float) -> tuple:
    splits = (
        re.split(delimiter, text)
        for delimiter in (r"\n[ \t\r#*/;-]*\n", r"\n", r"(?<=[.!?])\s+")
    )
    passage_bigrams = map(
        bigrams, {text}.union(*splits, best_matching_spans(text, threshold))
    )
    best_matches = (
        min((-2 * len(a & b) / (len(a) + len(b)), name) for name, b in TEMPLATE_BIGRAMS)
        for a in passage_bigrams
    )
    matches = sorted(match for match in best_matches if -match[0] >= threshold)
    return (
        (matches[0][1], -matches[0][0], sorted({name for _, name in matches}))
        if matches
        else (None, None, [])
    )


@pytest.mark.parametrize("threshold", [0.55, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, threshold):
    # Build synthetic notices by randomly dropping or replacing words.
    rng, texts = random.Random(0), []
    for _, notice in TEMPLATES:
        words = (
            word if rng.random() < 0.9 else rng.choice(["", "other"])
            for word in notice.split(" ")
        )
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join(
                [random_text(rng, 30), " ".join(words), random_text(rng, 9)]
            )
        )
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), threshold=threshold
    ).drop("matches")
    assert_rows(
        result_df,
        [
            (doc_id, *brute_force_license_match(text, threshold))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_dice_score_and_tie_break_match_hand_computed_values(spark):
    templates = [
        LicenseTemplate("late", "a b c d e f"),
        LicenseTemplate("early", "x b c d e y"),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "A, b c-d E y"), (2, "a b c d")]), templates
    )
    match = {"license": "early", "dice": 0.8, "passage": "A, b c-d E y"}
    assert_rows(
        result_df, [(1, "early", 0.8, ["early"], [match]), (2, None, None, [], [])]
    )


def test_detects_wrapped_header_and_trailing_notice_in_long_text(spark):
    header = next(
        text for name, text in TEMPLATES if name == "MPL-2.0" and len(text) > 150
    )
    commented_header = "".join(f"# {line}\n" for line in header.strip().splitlines())
    docs = make_documents_df(
        spark, [(1, f"{commented_header}\n{LONG_TEXT}\nRELEASED UNDER THE MIT LICENCE")]
    )
    assert scan_licenses(docs).first().licenses == ["MIT", "MPL-2.0"]


@pytest.mark.parametrize(
    "sign, gap, margin", [("", "\n\n", "\n\n"), ("# ", "\n#\n", "\n"), ("", " ", ". ")]
)
def test_detects_multi_paragraph_license_in_long_text(spark, sign, gap, margin):
    rng = random.Random(0)
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    headers = []
    for name in names:
        clauses = re.split(r"\n+(?=\d\. |THIS)", dict(TEMPLATES)[name].strip())
        headers.append(gap.join(sign + clause.replace("\n", " ") for clause in clauses))
    texts = [
        margin.join([random_text(rng, 300), header, random_text(rng, 900)])
        for header in headers
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate([*texts, margin.join(texts)]))
    )
    matches = [
        {"license": name, "dice": 1.0, "passage": header}
        for name, header in zip(names, headers)
    ]
    for row, expected in zip(
        result_df.orderBy("doc_id").collect(),
        [matches[:1], matches[1:], matches],
        strict=True,
    ):
        assert [
            match.asDict() | {"passage": match.passage.rstrip(".") + "."}
            for match in row.matches
        ] == expected


def test_edge_case_rows_match_no_license(spark):
    input_rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    assert_rows(
        scan_licenses(make_documents_df(spark, input_rows)),
        [(doc_id, None, None, [], []) for doc_id, _ in input_rows],
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_license_scan_runs_in_jvm_without_shuffle(spark, small_data):
    result_df = queries.license_scan(spark, small_data)
    docs = read_corpus(spark, small_data, "documents").collect()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    assert_rows(
        result_df.drop("matches"),
        [(doc.doc_id, *brute_force_license_match(doc.text, 0.8)) for doc in docs],
    )

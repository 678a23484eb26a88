import random

import numpy as np
import pyarrow as pa

from ringlift.llm import duplicates
from ringlift.llm.edit_distance import is_within_edit_distance
from ringlift.llm.edit_fingerprints import (
    EditEmbedding,
    fingerprint_to_hex,
    find_edit_duplicates,
    fingerprint_texts,
    fingerprint_similarity,
)
from ringlift.operators.frames import project, create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows

EMBEDDING = EditEmbedding()


def mistyped(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def test_batched_walk_matches_sequential_reference():
    rng = random.Random(0)
    texts = [
        random_text(rng, length) + "é😀" * (length % 2)
        for length in (3, 0, 2_000, 41, 1, 700)
    ]
    code_points = np.array([ord(char) for char in "".join(texts)], np.uint32)
    expected = []
    for first_step in EMBEDDING.first_steps:
        repeat_counts = []
        for text in texts:
            step = first_step
            for offset in EMBEDDING.place(np.array(list(map(ord, text)), np.uint32)):
                repeat_counts.append(1)
                while not EMBEDDING.moves[(offset + step) % len(EMBEDDING.moves)]:
                    step, repeat_counts[-1] = step + 1, repeat_counts[-1] + 1
                step += 1
        expected.append(repeat_counts)
    assert (
        EMBEDDING.stays(code_points, np.array(list(map(len, texts)))).T.tolist()
        == expected
    )


def test_fingerprint_depends_only_on_text(spark):
    input_rows = with_edge_case_ids([LONG_TEXT, *EDGE_CASE_TEXTS])
    result_df = project(
        fingerprint_texts(make_documents_df(spark, input_rows), EMBEDDING),
        "doc_id",
        hex=fingerprint_to_hex("text_fingerprint"),
    )
    expected = [
        (
            doc_id,
            EMBEDDING.fingerprints(pa.array([text or ""]))
            .astype(">i8")
            .tobytes()
            .hex(),
        )
        for doc_id, text in input_rows
    ]
    assert_rows(result_df, expected)
    assert len({fingerprint for _, fingerprint in expected}) == len(
        {text or "" for _, text in input_rows}
    )
    assert set(expected[1][1]) == {"0"}
    assert fingerprint_texts(make_documents_df(spark, []), EMBEDDING).count() == 0


def test_similarity_reflects_edits_at_any_position(spark):
    rng, input_rows = random.Random(0), []
    for _ in range(40):
        text = random_text(rng, 1_000)
        other = random_text(rng, 1_000)
        input_rows.append(
            (
                text,
                text,
                "#" + text,
                mistyped(rng, text, 3),
                text[:2_500] + other[2_500:],
                other,
            )
        )
    columns = ["text", "same", "shifted", "mistyped", "half", "other"]
    df = create_small_df(
        spark, input_rows, ", ".join(f"{name} string" for name in columns)
    )
    similarity_exprs = {
        name: f"avg({fingerprint_similarity('text_fingerprint', f'{name}_fingerprint')})"
        for name in columns[1:]
    }
    similarity = project(
        fingerprint_texts(df, EMBEDDING, columns, keep=()), **similarity_exprs
    ).first()
    assert (
        similarity.same == 1 and similarity.shifted > 0.9 and similarity.mistyped > 0.85
    )
    assert 0.45 < similarity.half < 0.65 and similarity.other < 0.15


def test_lsh_finds_near_duplicates_and_verification_rejects_false_positives(spark):
    rng = random.Random(0)
    originals = [random_text(rng, 400) for _ in range(60)]
    texts = [
        *originals,
        *(mistyped(rng, text, 4) for text in originals),
        *(text + "#" * 9 for text in originals),
    ]
    input_rows = [
        *enumerate(texts),
        (200, None),
        (201, ""),
        (201, ""),
        (None, originals[7]),
    ]
    result_df = find_edit_duplicates(
        make_documents_df(spark, input_rows), EMBEDDING, max_edits=4
    )
    component_ids = {row.doc_id: row.component_id for row in result_df.collect()}
    assert all(
        component_ids[60 + doc_id] in (doc_id, 60 + doc_id) for doc_id in range(60)
    )
    assert (
        np.mean([component_ids[60 + doc_id] == doc_id for doc_id in range(60)]) >= 0.95
    )
    assert all(
        component_ids[doc_id] == doc_id for doc_id in (*range(60), *range(120, 180))
    )
    assert (result_df.count(), component_ids[201], component_ids[None]) == (
        len(input_rows),
        200,
        7,
    )


def test_edit_threshold_scales_with_text_length(spark):
    rng = random.Random(0)
    originals = [random_text(rng, length) for length in (200, 800, 3_000) * 10]
    texts = [*originals, *(mistyped(rng, text, len(text) // 30) for text in originals)]
    within_limit = random_text(rng, 500)[:1_900]
    over_limit = random_text(rng, 500)[:1_900]
    texts += [
        within_limit,
        within_limit + "#" * 100,
        over_limit,
        over_limit + "#" * 101,
    ]
    result_df = find_edit_duplicates(
        make_documents_df(spark, enumerate(texts)), EMBEDDING
    ).select("doc_id", "component_id")
    assert_rows(result_df, list(enumerate([*range(30), *range(30), 60, 60, 62, 63])))


def test_bounded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(0)
    input_rows = [
        ["".join(rng.choices("ab é😀", k=rng.randrange(14))) for _ in range(2)]
        for _ in range(600)
    ]
    input_rows += [
        [text := random_text(rng, 100), mistyped(rng, text, num_edits)]
        for num_edits in range(40)
    ]
    pairs = (
        create_small_df(spark, input_rows, "a string, b string")
        .selectExpr("*", "levenshtein(a, b)")
        .toArrow()
    )
    left_texts, right_texts, distances = (
        column.combine_chunks() for column in pairs.columns
    )
    assert is_within_edit_distance(left_texts, right_texts, distances.to_numpy()).all()
    assert not is_within_edit_distance(
        left_texts, right_texts, distances.to_numpy() - 1
    ).any()


def test_edit_distance_is_exact_for_very_long_texts():
    text = random_text(random.Random(0), 300_000)
    edited = "#".join(
        text[start : start + 10_000] for start in range(0, len(text), 10_000)
    )
    bounds = len(edited) - len(text) - np.arange(2)
    assert is_within_edit_distance(
        pa.array([text] * 2), pa.array([edited] * 2), bounds
    ).tolist() == [True, False]


def test_count_filter_prunes_candidate_pairs_before_verification(spark, monkeypatch):
    original_confirmed = duplicates._confirmed
    pair_counts = []

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(duplicates, "_confirmed", spy_confirmed)
    passage = random_text(random.Random(0), 400)
    texts = [f"{passage} {letter * (len(passage) // 10)}" for letter in "abcdefgh"]
    assert find_edit_duplicates(
        make_documents_df(spark, enumerate(texts)), EMBEDDING
    ).filter("kept").count() == len(texts)
    assert pair_counts == [0]

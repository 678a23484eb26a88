"""License detection by the Dice coefficient of word bigrams, using only built-in expressions and no shuffle.

A notice is a small part of its document, so templates are compared with passages: the whole text, each paragraph,
line and sentence, and any span of consecutive lines and sentences, including spans that cross paragraphs. For sets
A and B, Dice = 2|intersection(A, B)| / (|A|+|B|) reaches t only if the intersection is at least t / (2-t) of each
set's size. This bound gives three prefilters, none of which causes false negatives:

- A template is a candidate only for passages whose bigram count is within that ratio of its own.
- A match can miss only a few template bigrams, so it must contain one of a set of anchor words that cover more.
- Spans are compared only with templates that share enough bigrams with the whole text.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession

from ringlift.errors import SizeLimitExceededError
from ringlift.functions.sql import array_literal, literal, is_in, struct_of
from ringlift.functions.values import to_exact_fraction
from ringlift.llm.expressions import let
from ringlift.llm.license_templates import TEMPLATES, LicenseTemplate
from ringlift.llm.tables import select_texts
from ringlift.operators.frames import project, create_small_df

# Templates are inlined into the query plan as literals.
MAX_TEMPLATE_CHARS = 4 << 20

_WORD_PATTERN = literal(r"[\p{L}\p{N}]+")
# Delimiters for paragraphs (a line that is blank or has only comment markers), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[ \t\r#*/;-]*\n", r"\n", r"(?<=[.!?])\s+")
# Spans consist of segments, split at line or sentence ends. Concatenating the segments restores the text.
_SEGMENT_BOUNDARY = literal(r"(?<=\s)(?<=\n|[.!?]\s)")
_WHITESPACE = literal(" \t\r\n")


def _words(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), 'licenc', 'licens'), {_WORD_PATTERN}, 0)"


def _bigrams(words: str) -> str:
    leading_words = f"slice({words}, 1, greatest(size({words}) - 1, 0))"
    return f"array_distinct(transform({leading_words}, (word, place) -> concat(word, ' ', {words}[place + 1])))"


def _normalise_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Return each template's license and bigrams, computed with the same expressions used for documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise SizeLimitExceededError(
            f"The templates have more than {MAX_TEMPLATE_CHARS:,} characters."
        )
    words_df = project(
        create_small_df(spark, templates, "license string, text string"),
        "license",
        words=_words("text"),
    )
    rows = project(words_df, "license", bigrams=_bigrams("words")).collect()
    if not rows or not all(row.bigrams for row in rows):
        raise ValueError("A scan needs templates, each of two words or more.")
    return rows


def _select_anchor_words(bigrams: Sequence[str], min_overlap: int) -> set[str]:
    """Greedily select a template's longest words until fewer than `min_overlap` bigrams remain uncovered."""
    uncovered, anchors = [bigram.split() for bigram in bigrams], set()
    while len(uncovered) >= min_overlap:
        anchor = max(
            (word for pair in uncovered for word in pair),
            key=lambda word: (len(word), word),
        )
        anchors.add(anchor)
        uncovered = [pair for pair in uncovered if anchor not in pair]
    return anchors


def _dice_coefficient(bigrams: str) -> str:
    return f"2 * size(array_intersect({bigrams}, known.bigrams)) / (size({bigrams}) + size(known.bigrams))"


def _find_candidate_spans(threshold: Fraction) -> str:
    """Build SQL for the spans of `worded` segments that match a `present` template, best first, then shortest.

    A span is extended until it is too large for every template. Spans never start with a segment that adds no `held`
    bigram or end with one that adds no new bigram, since they would match at least as well without that segment.
    """
    with_next_word = (
        "concat(unit.words, slice(coalesce(get(worded, at + 1).words, array()), 1, 1))"
    )
    segment = struct_of(
        at="at",
        place="unit.place",
        own=_bigrams("unit.words"),
        onward=_bigrams("joined"),
    )
    segments = (
        f"transform(worded, (unit, at) -> {let('joined', with_next_word, segment)})"
    )

    candidates = (
        "filter(present, known -> size(found) BETWEEN known.least AND known.most)"
    )
    sort_key = (
        f"-array_max(transform({candidates}, known -> {_dice_coefficient('found')}))"
    )
    span = struct_of(
        order=sort_key, length="chain[last].place - head.place + 1", first="head.place"
    )
    matches = f"filter(array({span}), run -> size(found) > grown.size AND -run.order >= {literal(float(threshold))})"
    carried_bigrams = "array_union(grown.onward, chain[last].onward)"
    next_state = struct_of(
        size="size(found)",
        onward=carried_bigrams,
        runs=f"concat(grown.runs, {matches})",
    )
    extend_span = let("found", "array_union(grown.onward, chain[last].own)", next_state)
    empty_spans = (
        "CAST(array() AS ARRAY<STRUCT<order: DOUBLE, length: INT, first: INT>>)"
    )
    initial_state = struct_of(
        size="0", onward="CAST(array() AS ARRAY<STRING>)", runs=empty_spans
    )
    merge_fn = f"(grown, last) -> IF(grown.size > largest, grown, {extend_span})"
    spans_from_head = f"aggregate(sequence(head.at, size(chain) - 1), {initial_state}, {merge_fn}).runs"
    spans = f"flatten(transform(filter(chain, head -> arrays_overlap(head.onward, held)), head -> {spans_from_head}))"
    return let(
        "chain",
        segments,
        let("largest", "array_max(present.most)", f"sort_array({spans})"),
    )


def _select_best_spans(
    text: str, template_array: str, all_bigrams: Sequence[str], threshold: Fraction
) -> str:
    """Build SQL for the best non-overlapping matching spans, so part of one license is not mistaken for another."""
    overlaps = "exists(kept, other -> other.first < run.first + run.length AND run.first < other.first + other.length)"
    disjoint = f"aggregate(runs, slice(runs, 1, 0), (kept, run) -> IF({overlaps}, kept, concat(kept, array(run))))"
    span_texts = f"transform({disjoint}, run -> btrim(array_join(slice(units, run.first + 1, run.length), ''), {_WHITESPACE}))"
    segments = f"transform(units, (unit, number) -> {struct_of(place='number', words=_words('unit'))})"
    non_empty_segments = f"filter({segments}, unit -> size(unit.words) > 0)"
    spans_from_segments = let(
        "worded",
        non_empty_segments,
        let("runs", _find_candidate_spans(threshold), span_texts),
    )
    spans = let("units", f"split({text}, {_SEGMENT_BOUNDARY})", spans_from_segments)
    shared_bigrams = let(
        "words",
        _words(text),
        f"filter({_bigrams('words')}, pair -> {is_in('pair', all_bigrams)})",
    )
    candidates = f"filter({template_array}, known -> size(array_intersect(known.bigrams, held)) >= known.least)"
    return let(
        "held",
        shared_bigrams,
        let("present", candidates, f"IF(size(present) > 0, {spans}, array())"),
    )


def _match_templates(text: str, templates: Sequence[Row], threshold: Fraction) -> str:
    """Build SQL for the best template match of each matching passage in `text`, highest score first."""
    ratio, anchors, template_structs = threshold / (2 - threshold), set(), []
    for name, bigrams in templates:
        min_size = math.ceil(len(bigrams) * ratio)
        max_size = math.floor(len(bigrams) / ratio)
        anchors |= _select_anchor_words(bigrams, min_size)
        template_structs.append(
            struct_of(
                license=literal(name),
                least=str(min_size),
                most=str(max_size),
                bigrams=array_literal(bigrams),
            )
        )

    def contains_anchor(words: str) -> str:
        return f"exists({words}, word -> {is_in('word', sorted(anchors))})"

    template_array = f"array({', '.join(template_structs)})"
    candidates = f"filter({template_array}, known -> size(found) BETWEEN known.least AND known.most)"
    match = struct_of(
        order=f"-({_dice_coefficient('found')})",
        license="known.license",
        passage="passage",
    )
    best_match = let(
        "found",
        _bigrams("words"),
        f"array_min(transform({candidates}, known -> {match}))",
    )
    passage_match = let(
        "words",
        _words("passage"),
        f"IF({contains_anchor('words')}, {best_match}, NULL)",
    )
    splits = ", ".join(
        f"split({text}, {literal(delimiter)})" for delimiter in _PASSAGE_DELIMITERS
    )
    spans = _select_best_spans(
        text,
        template_array,
        sorted({pair for _, bigrams in templates for pair in bigrams}),
        threshold,
    )
    new_spans = f"filter({spans}, run -> NOT exists(parts, part -> btrim(part, {_WHITESPACE}) = run))"
    passages = let(
        "parts", f"concat(array({text}), {splits})", f"array_union(parts, {new_spans})"
    )
    scored_passages = f"transform({passages}, passage -> {passage_match})"
    matches = f"sort_array(filter({scored_passages}, best -> -best.order >= {literal(float(threshold))}))"
    output_struct = struct_of(
        license="best.license", dice="-best.order", passage="best.passage"
    )
    return f"IF({contains_anchor(_words(text))}, transform({matches}, best -> {output_struct}), array())"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best `license` and `dice` score, all `licenses`, and the supporting `matches`.

    Texts are tokenized into lowercase alphanumeric words, with 'licence' normalised to 'license'. A passage
    matches its closest template if Dice reaches `threshold`; ties are broken alphabetically by identifier.
    Where spans of lines and sentences overlap, only the best one counts as a passage.
    If nothing matches, as with null or empty text, `license` and `dice` are null and the arrays are empty. Rows
    with null or duplicate ids are scanned like any other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    matches = _match_templates(
        "text",
        _normalise_templates(docs.sparkSession, templates),
        to_exact_fraction(threshold),
    )
    return project(
        project(select_texts(docs), "doc_id", matches=matches),
        "doc_id",
        license="get(matches, 0).license",
        dice="get(matches, 0).dice",
        licenses="sort_array(array_distinct(matches.license))",
        matches="matches",
    )

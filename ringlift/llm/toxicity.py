"""Score toxicity with a k-nearest-neighbour vote over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on a few words, whereas cosine similarity over all words reflects topic. Feature selection
(Yang and Pedersen, 1997) therefore limits the vocabulary to words and stems with high, statistically significant
lift in toxic examples, plus one out-of-vocabulary (OOV) term for all other words. The neighbour search is exact,
and Platt scaling fitted on the examples' leave-one-out votes converts a vote into a probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ringlift.errors import SizeLimitExceededError
from ringlift.functions.sql import literal
from ringlift.llm.batches import (
    to_list_array,
    map_column,
    extract_search_terms,
    slice_batches,
    split_words,
)
from ringlift.llm.block_max import BlockMaxIndex
from ringlift.llm.tables import ScratchDir, select_texts
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.ordering import top_k

MAX_EXAMPLES = 30_000
# These limits keep the model sent to the executors below about 40 MB.
MAX_DISCRIMINATIVE_TERMS = 4_096
MAX_TERM_LENGTH = 256
MAX_POSTINGS = 2_000_000

# Word prefixes serve as language-independent stems.
STEM_LENGTHS = (4, 5, 6, 7)
# A discriminative term must be at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 8
_FALSE_DISCOVERY_RATE = 0.05

_SCORE_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id:bigint, similarity:double, examples:bigint, toxic_examples:bigint>>"
)

# Sorted term IDs and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length with a `*` suffix. The stem is null if the word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _iter_vectors(terms: pa.Array, weights: pa.Array) -> Iterator[SparseVector]:
    return zip(terms.to_numpy(False), weights.to_numpy(False))


@dataclass(frozen=True)
class Vocabulary:
    """The discriminative terms (`telling`) and their IDF weights (`rarity`). The last weight is for the OOV term."""

    telling: Sequence[str]
    rarity: np.ndarray

    def vectors(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the term IDs and weights of each text's unit TF-IDF vector. End of text counts as one OOV word."""
        words = extract_search_terms(split_words(texts))
        vocab = pa.array(self.telling, pa.string())
        form_ids = np.column_stack(
            [
                pc.index_in(form, vocab).fill_null(-1)
                for form in _iter_word_forms(words.distinct)
            ]
        )
        in_vocab = (form_ids >= 0).any(axis=1)
        positions = np.flatnonzero(in_vocab[words.codes])
        matches = form_ids[words.codes[positions]]
        pairs, counts = np.unique(
            (words.owners[positions, None] << 32 | matches)[matches >= 0],
            return_counts=True,
        )
        pairs = np.append(pairs, np.arange(len(texts)) << 32 | len(vocab))
        order = pairs.argsort()
        rows, terms = np.divmod(pairs[order], 1 << 32)
        weights = (
            1 + np.log(np.append(counts, words.totals(~in_vocab) + 1)[order])
        ) * self.rarity[terms]
        sizes = np.bincount(rows)
        return [
            to_list_array(terms, sizes),
            to_list_array(
                weights / np.sqrt(np.bincount(rows, weights**2))[rows], sizes
            ),
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with the Platt scaling coefficients that convert a vote to log odds.

    Examples with identical vectors are merged into one point, with their minimum ID, total count and toxic count.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(
        self, vector: SparseVector, held_out_point: int = -1, held_out_label: int = 0
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a vote in [-1, 1], the contributing points and their cosine similarities.

        Each of the `k` nearest examples is weighted by its cosine similarity. Examples in the same point share its
        top-k slots equally. Pass `held_out_point` and `held_out_label` for a leave-one-out vote.
        """
        points, similarities = self.index.search(*vector, self.k + 1)
        counts = self.examples[points] - (points == held_out_point)
        toxic_counts = self.toxic[points] - (points == held_out_point) * held_out_label
        slots = np.diff(np.minimum(counts.cumsum(), self.k), prepend=0)
        vote = (
            slots * similarities * (2 * toxic_counts - counts) / np.maximum(counts, 1)
        ).sum() / self.k
        return vote, points[slots > 0], similarities[slots > 0]

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's toxicity probability, discriminative terms and nearest neighbours."""
        terms, weights = self.vocabulary.vectors(texts)
        term_strings = (
            pa.array([*self.vocabulary.telling, None], pa.string())
            .take(terms.values)
            .drop_null()
        )
        oov_result = self.vote((np.array([len(self.vocabulary.telling)]), np.ones(1)))
        results = [
            self.vote(vector) if len(vector[0]) > 1 else oov_result
            for vector in _iter_vectors(terms, weights)
        ]
        votes, nearest, similarities = zip(*results)
        points = np.concatenate(nearest)
        neighbours = pa.StructArray.from_arrays(
            [
                self.ids[points],
                np.concatenate(similarities),
                self.examples[points],
                self.toxic[points],
            ],
            ["doc_id", "similarity", "examples", "toxic_examples"],
        )
        return [
            pa.array(_sigmoid(self.slope * np.array(votes) + self.intercept)),
            to_list_array(term_strings, pc.list_value_length(terms).to_numpy() - 1),
            to_list_array(neighbours, list(map(len, nearest))),
        ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to smoothed labels (Platt, 1999) using damped Newton steps."""
    if not labels.any():
        return 0.0, -math.inf
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    features, coef = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)
    # A small L2 penalty forces the slope to 0 when all votes are equal.
    penalty = np.diag([1e-6, 0])

    def loss(coef: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ coef) - targets * (features @ coef)
        ).sum() + coef @ penalty @ coef / 2

    while True:
        probs = _sigmoid(features @ coef)
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, features.T @ (targets - probs) - penalty @ coef)
        while loss(coef + step) > loss(coef):
            step /= 2
        if loss(coef) - loss(coef + step) < 1e-10:
            return tuple((coef + step).tolist())
        coef += step


def _sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample the labelled IDs with the lowest hashes and deduplicate by text. Conflicting labels resolve to toxic."""
    valid_labels = project(
        labels, doc_id="bigint(doc_id)", toxic="boolean(toxic)"
    ).dropna()
    hashed = with_columns(
        aggregate(valid_labels, ["doc_id"], toxic="max(toxic)"),
        draw="xxhash64(doc_id) / pow(2, 64) + 0.5",
    )
    # Downsample first so that the input to the final top-k task does not grow with the table.
    fraction = (2 * max_examples + 100) / max(hashed.count(), 1)
    sampled = top_k(
        hashed.filter(f"draw <= {literal(fraction)}"), ["draw", "doc_id"], max_examples
    ).drop("draw")
    labelled = select_texts(docs).join(broadcast(sampled), "doc_id")
    deduped_by_id = aggregate(labelled, ["doc_id", "toxic"], text="max(text)")
    return aggregate(deduped_by_id, ["text"], doc_id="min(doc_id)", toxic="max(toxic)")


def _count_docs_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = extract_search_terms(split_words(batch["text"]))
        rows = words.owners
        row_label_keys = rows << 32 | batch["toxic"].to_numpy(False)[rows]
        for form in _iter_word_forms(words.distinct):
            terms = form.dictionary_encode(null_encoding="encode")
            keys = np.sort(row_label_keys | terms.indices.to_numpy()[words.codes] << 1)
            doc_freq = np.bincount(
                keys[np.diff(keys, prepend=-1) > 0] & 0xFFFFFFFF,
                None,
                2 * len(terms.dictionary),
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "clean": doc_freq[::2],
                    "toxic": doc_freq[1::2],
                }
            ).drop_null()


def _select_vocabulary(examples: DataFrame, scratch: ScratchDir) -> Vocabulary:
    """Select terms that meet the minimum lift and pass a G-test with Benjamini-Hochberg correction."""
    n_toxic, n_docs = examples.selectExpr("count_if(toxic)", "count(*)").first()
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_docs_per_term, "term string, clean bigint, toxic bigint"
    )
    totals = aggregate(partial_counts, ["term"], clean="sum(clean)", toxic="sum(toxic)")
    candidates = with_columns(totals, holders="clean + toxic").filter(
        f"holders > 1 AND length(term) <= {MAX_TERM_LENGTH}"
    )
    counts = scratch.store(candidates)

    def log_likelihood(successes: str, trials: str) -> str:
        outcomes = (
            f"IF({n} > 0, {n} * ln({n} / {trials}), 0)"
            for n in (successes, f"({trials} - {successes})")
        )
        return f"({' + '.join(outcomes)})"

    alt_loglik = f"{log_likelihood('toxic', 'holders')} + {log_likelihood(f'({n_toxic} - toxic)', f'({n_docs} - holders)')}"
    scored = with_columns(
        counts,
        gain=f"greatest({alt_loglik} - {log_likelihood(str(n_toxic), str(n_docs))}, 0)",
    )
    high_lift = scored.filter(
        f"toxic * {n_docs - n_toxic} >= {_MIN_LIFT} * clean * {n_toxic}"
    )
    selected = top_k(high_lift, ["-gain", "term"], MAX_DISCRIMINATIVE_TERMS).collect()
    n_tests = counts.count()
    while (
        selected
        and math.erfc(math.sqrt(selected[-1].gain))
        > _FALSE_DISCOVERY_RATE * len(selected) / n_tests
    ):
        selected.pop()
    doc_freq = np.array([*(row.holders for row in selected), n_docs])
    return Vocabulary(
        [row.term for row in selected], 1 + np.log((n_docs + 1) / (doc_freq + 1))
    )


def _index_examples(
    examples: pa.Table, vocabulary: Vocabulary, k: int
) -> ToxicityModel:
    """Index the example vectors and return a calibrated model. `examples` must be sorted by `doc_id`."""
    labels = examples["toxic"].to_numpy()
    ids = examples["doc_id"].to_numpy()
    vectors = list(_iter_vectors(examples["terms"], examples["weights"]))
    rows_by_vector = defaultdict(list)
    for row, (terms, weights) in enumerate(vectors):
        rows_by_vector[terms.tobytes(), weights.tobytes()].append(row)
    point_stats = [
        (rows[0], len(rows), labels[rows].sum()) for rows in rows_by_vector.values()
    ]
    first_rows, counts, toxic_counts = np.array(point_stats, np.int64).reshape(-1, 3).T
    points = examples.take(first_rows)
    point_indices = np.arange(len(points)).repeat(
        pc.list_value_length(points["terms"]).to_numpy()
    )
    terms, weights = (
        pc.list_flatten(points[name]).to_numpy() for name in ("terms", "weights")
    )
    index = BlockMaxIndex(point_indices, terms, weights, len(vocabulary.rarity))
    model = ToxicityModel(vocabulary, index, ids[first_rows], counts, toxic_counts, k)

    votes = np.zeros(len(labels))
    for point, rows in enumerate(map(np.array, rows_by_vector.values())):
        for label in set(labels[rows].tolist()):
            votes[rows[labels[rows] == label]] = model.vote(
                vectors[rows[0]], point, int(label)
            )[0]
    slope, intercept = _fit_platt_scaling(votes, labels)
    return replace(model, slope=slope, intercept=intercept)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, k: int = 7, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents, using the `toxic` column of `labels` as the target.

    Label rows with a null `doc_id` or `toxic` are ignored. With no toxic examples, the model scores every text 0.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples = scratch.store(_sample(docs, labels, max_examples))
        vocabulary = _select_vocabulary(examples, scratch)
        vectorised = map_column(
            examples,
            "text",
            vocabulary.vectors,
            "terms array<bigint>, weights array<double>",
        )
        vectors = scratch.store(vectorised)
        if (
            vectors.selectExpr("coalesce(sum(size(terms)), 0)").first()[0]
            > MAX_POSTINGS
        ):
            raise SizeLimitExceededError(
                f"The examples have more than {MAX_POSTINGS:,} postings. Lower `max_examples`."
            )
        return _index_examples(vectors.toArrow().sort_by("doc_id"), vocabulary, k)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score` in [0, 1], with its discriminative `terms` and `neighbours` as evidence.

    The score depends only on the full `text`. All texts without discriminative terms, including null and empty
    ones, get the same score. Similarity ties are broken by lowest ID. Rows with null or duplicate IDs are scored
    like any other. Does not shuffle.
    """
    return map_column(select_texts(docs), "text", model.score, _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` would score below `threshold`, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.filter(pc.less(model.score(batch["text"])[0], threshold))

    safe_names = (
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    )
    typed_df = with_columns(docs.toDF(*safe_names), text="string(text)")
    return typed_df.mapInArrow(filter_batches, typed_df.schema).toDF(*docs.columns)

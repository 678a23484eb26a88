"""Allow or block URLs using site rules, falling back to term matching when no rule applies."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ringlift.functions.sql import case_when, literal, lookup
from ringlift.llm.batches import map_column
from ringlift.operators.frames import with_columns, project

ALLOW, BLOCK = "allow", "block"

# Terms that are enough on their own to flag an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "milf",
    "porn",
    "porno",
    "pornography",
    "xxx",
    "casino",
    "casinos",
    "sportsbook",
    "cialis",
    "levitra",
    "viagra",
    "keygen",
    "warez",
)
# Terms that also appear on harmless sites, weighted by signal strength.
SOFT_TERMS = {
    "adult": 0.5,
    "erotic": 0.75,
    "escort": 0.75,
    "escorts": 0.75,
    "naked": 0.5,
    "nude": 0.75,
    "sex": 0.75,
    "bet": 0.5,
    "bets": 0.75,
    "betting": 0.75,
    "jackpot": 0.75,
    "poker": 0.75,
    "roulette": 0.75,
    "slots": 0.5,
    "pharmacy": 0.5,
    "pills": 0.75,
    "steroids": 0.75,
    "crack": 0.5,
    "loans": 0.5,
    "payday": 0.75,
    "replica": 0.5,
    "torrent": 0.75,
    "bonus": 0.25,
    "buy": 0.25,
    "cheap": 0.5,
    "free": 0.25,
    "hot": 0.25,
    "win": 0.25,
}

_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
        "rejected": pa.bool_(),
    }
)
_HITS_SCHEMA = "strict_hits int, soft_hits int, soft_weight double, terms array<string>, rejected boolean"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        return f"endswith(concat('.', host), {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


class UrlVocabulary(NamedTuple):
    """Lowercase blocklist terms. A URL is rejected on any strict term, or if distinct soft terms meet both minimums."""

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = SOFT_TERMS
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


class _TermMatcher:
    """Match vocabulary terms with an Aho-Corasick automaton, built lazily in each task."""

    def __init__(self, vocabulary: UrlVocabulary):
        self._vocabulary = vocabulary
        self._strict = frozenset(vocabulary.strict)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self._strict, *self._vocabulary.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def _judge(self, url: str) -> tuple:
        text = f" {unquote(url).lower()} "
        vocabulary = self._vocabulary
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        hits = Counter(
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        )
        soft_terms = sorted(hits.keys() - self._strict)
        soft_hits = sum(hits[term] for term in soft_terms)
        weight = sum(vocabulary.soft[term] for term in soft_terms)
        strict_hits = hits.total() - soft_hits
        meets_soft_thresholds = (
            len(soft_terms) >= vocabulary.min_soft_terms
            and weight >= vocabulary.min_soft_weight
        )
        return (
            strict_hits,
            soft_hits,
            weight,
            sorted(hits),
            strict_hits > 0 or meets_soft_thresholds,
        )

    def __call__(self, urls: pa.Array) -> list[pa.Array]:
        return pa.array(
            [self._judge(url) for url in urls.to_pylist()], _HITS_TYPE
        ).flatten()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, the matching `rule`, a `verdict` and term hits.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, the vocabulary
    determines the verdict. Terms are matched against the full URL, percent-decoded and lowercased, and count only
    when not adjacent to a letter. A null URL or one without `://` has an empty host and path. Rows with null or
    duplicate IDs are classified like any other. Does not shuffle.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}."
        )
    parsed = with_columns(
        project(pages, "page_id", url="coalesce(string(url), '')"),
        host=f"translate(regexp_extract(url, '://([^/?#]*)'), '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')",
        path="regexp_extract(url, '://[^/?#]*([^?#]*)')",
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    matching_rule = case_when(
        [(rule.fits, literal(rule.name)) for rule in longest_first], "string(NULL)"
    )
    with_matches = with_columns(
        map_column(parsed, "url", _TermMatcher(vocabulary), _HITS_SCHEMA),
        rule=matching_rule,
    )
    rule_verdict = lookup("rule", {rule.name: rule.verdict for rule in reversed(rules)})
    classified = with_columns(
        with_matches,
        verdict=f"coalesce({rule_verdict}, IF(rejected, '{BLOCK}', '{ALLOW}'))",
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *_HITS_TYPE.names[:-1]
    )

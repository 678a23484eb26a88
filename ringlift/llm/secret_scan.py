"""Detect and redact credentials with built-in Spark expressions, scanning each distinct text once per rule.

A text is identified by its SHA-256 (`blob`), and a rule's version is a hash of its definition. The ledger records
the rule versions each blob was scanned with and the match offsets, but never the secrets. Each run scans only the
missing (blob, version) pairs and publishes them as one release, so an interrupted run leaves the ledger unchanged.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import array_literal, literal, is_in, quote, struct_of
from ringlift.llm.expressions import content_hash, let
from ringlift.llm.joins import broadcast_if_small
from ringlift.llm.tables import ScratchDir
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.joins import join_lookup
from ringlift.sources.releases import (
    find_release,
    latest_release_number,
    resolve_output_dir,
    publish,
)

MASK = "[REDACTED]"


class SecretRule(NamedTuple):
    """A Java regex whose leftmost, non-overlapping matches are reported as findings.

    The secret is capture group `group`, which must end where the match ends. Matches whose secret is shorter
    than `min_length` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]


# Password and token assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9._~+/=-]+)", 1, 20),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<start:bigint, end:bigint, kind:string, first_byte:bigint, end_byte:bigint, version:string>>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings {_FINDINGS_TYPE}"


def _match_offset_deltas(rule: SecretRule) -> str:
    """Build SQL listing a pending rule's matches, each with its length and end offset from the previous match's end."""
    pattern = literal(rule.pattern)
    gaps = f"split(text, {pattern})"
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    delta = struct_of(
        version=literal(rule.version),
        kind=literal(rule.kind),
        chars="length(gaps[place]) + length(matches[place])",
        bytes="octet_length(gaps[place]) + octet_length(matches[place])",
        match_chars="length(matches[place])",
        secret_bytes="octet_length(secret)",
        passes=f"length(secret) >= {rule.min_length}",
    )
    deltas = f"transform(regexp_extract_all(text, {pattern}, {rule.group}), (secret, place) -> {delta})"
    condition = (
        f"array_contains(versions, {literal(rule.version)}) AND text RLIKE {pattern}"
    )
    return f"IF({condition}, {let('gaps', gaps, let('matches', matches, deltas))}, array())"


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan distinct blobs, each with its `text` and pending rule `versions`, and return their ledger rows."""
    delta_arrays = project(
        blobs,
        "blob",
        "versions",
        steps=f"concat({', '.join(map(_match_offset_deltas, rules))})",
    )
    deltas = delta_arrays.selectExpr(
        "blob", "versions", "posexplode_outer(steps) AS (place, step)"
    )
    window = (
        "OVER (PARTITION BY blob, step.version ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    offsets = with_columns(
        deltas,
        end_char=f"sum(step.chars) {window}",
        end_byte=f"sum(step.bytes) {window}",
    )
    finding = struct_of(
        start="end_char - step.match_chars",
        end="end_char",
        kind="step.kind",
        first_byte="end_byte - step.secret_bytes",
        end_byte="end_byte",
        version="step.version",
    )
    return aggregate(
        offsets,
        ["blob", "versions"],
        findings=f"collect_list(IF(step.passes, {finding}, NULL))",
    )


class SecretLedger:
    """Scan results from all previous runs that used the same `folder`. Starts empty if no folder is given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ):
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._spark = spark
        self._folder = resolve_output_dir(spark, folder)
        self._rules = list(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self._rules]

    def _scans(self) -> DataFrame | None:
        """Read all recorded scans, if any. Blobs from expired releases are simply rescanned."""
        release_numbers = range(
            1, (latest_release_number(self._spark, self._folder) or 0) + 1
        )
        releases = filter(
            None,
            (
                find_release(self._spark, self._folder, number)
                for number in release_numbers
            ),
        )
        paths = [release.table_location("scans") for release in releases]
        return (
            self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths) if paths else None
        )

    def update(self, files: DataFrame) -> DataFrame:
        """Scan each distinct `text` with the rules not yet applied to it and return the new ledger rows."""
        return self._add_scans(files, self._scans())

    def _add_scans(
        self, files: DataFrame, previous_scans: DataFrame | None
    ) -> DataFrame:
        texts = project(files, blob=content_hash("text"), text="string(text)")
        blobs = texts.dropDuplicates(["blob"])
        versions = array_literal(self._versions)
        with ScratchDir(self._spark) as scratch:
            if previous_scans is None:
                to_scan = with_columns(blobs, versions=versions)
            else:
                scanned = aggregate(
                    previous_scans, ["blob"], seen="flatten(collect_set(versions))"
                )
                history = texts.select("blob").distinct().join(scanned, "blob", "left")
                missing = project(
                    history,
                    "blob",
                    versions=f"array_except({versions}, coalesce(seen, array()))",
                )
                pending = scratch.store(missing.filter("size(versions) > 0"))
                to_scan = blobs.join(
                    broadcast_if_small(pending.select("blob")), "blob", "semi"
                ).join(pending, "blob")
            return publish(
                self._spark, self._folder, scans=_scan_blobs(to_scan, self._rules)
            ).read("scans")

    def _findings(self, files: DataFrame) -> DataFrame:
        """Update the ledger and return the findings of the current rules, one row per blob and finding."""
        previous_scans = self._scans()
        new_scans = self._add_scans(files, previous_scans)
        scans = new_scans if previous_scans is None else new_scans.union(previous_scans)
        findings = scans.selectExpr("blob", "inline(findings)").filter(
            is_in("version", self._versions)
        )
        # Deduplicate, because concurrent runs may have scanned the same blob.
        return findings.repartition("blob").distinct()

    def scan(self, files: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `keys` (e.g. path and revision) with the `blob` and `findings` of its full `text`.

        Findings are sorted by `start`. `start` and `end` (exclusive) are code point offsets of the full match,
        while `first_byte` and `end_byte` are UTF-8 byte offsets of the secret. Null text is treated as empty and
        has no findings. Rows with null or duplicate keys are reported like any other.
        """
        findings_by_blob = aggregate(
            self._findings(files),
            ["blob"],
            findings="sort_array(collect_list(struct(start, end, kind, first_byte, end_byte, version)))",
        )
        joined = join_lookup(
            project(files, *keys, blob=content_hash("text")),
            findings_by_blob,
            "blob",
            "left",
        )
        return project(
            joined,
            *keys,
            blob="lower(hex(blob))",
            findings="coalesce(findings, array())",
        )

    def redact(
        self, files: DataFrame, mask: str = MASK, length_column: str | None = None
    ) -> DataFrame:
        """Replace each secret in `text` with `mask`, keeping all rows and columns. Overlapping secrets share one mask.

        `length_column`, if present, is set to the new length. Rows with no secrets or null text are unchanged.
        """
        preceding = "ORDER BY first_byte, end_byte ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        spans = with_columns(
            self._findings(files),
            reach=f"max(end_byte) OVER (PARTITION BY blob {preceding})",
        )
        gap = struct_of(
            first="coalesce(reach, 0)", size="first_byte - coalesce(reach, 0)"
        )
        clean_spans = aggregate(
            spans,
            ["blob"],
            gaps=f"sort_array(collect_list(IF(reach >= first_byte, NULL, {gap})))",
            tail="max(end_byte)",
        )
        df = join_lookup(
            project(files, blob=content_hash("text"), file="struct(*)"),
            clean_spans,
            "blob",
            "left",
        )
        segments = (
            "transform(gaps, gap -> string(substr(raw, gap.first + 1, gap.size)))"
        )
        masked = f"array_join(array_append({segments}, string(substr(raw, tail + 1))), {literal(mask)})"
        df = with_columns(
            df,
            masked=f"IF(gaps IS NULL, NULL, {let('raw', 'binary(string(file.text))', masked)})",
        )
        overrides = {"text": "masked", length_column: "length(masked)"}
        columns = {
            name: f"coalesce({overrides.get(name, 'NULL')}, file.{quote(name)})"
            for name in files.columns
        }
        return project(df, **columns)

"""Find and redact credentials in texts.

A trigram index selects candidate texts for each rule, and the rule's regex runs only on those. Rules without a
required trigram run on every text. In both cases the results are identical to a full scan.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.arrays import slice_texts
from starmart.llm.columns import text_hash, sanitize_text, with_lookup
from starmart.llm.trigram_index import matching_texts, trigram_index
from starmart.llm.trigram_queries import ANY_TEXT, trigram_query, trigrams_in
from starmart.sources.scratch import materialize, materialize_and_clean_up

# Maximum number of (candidate, rule) pairs to broadcast. Above this, the join shuffles the texts.
MAX_BROADCAST_CANDIDATES = 200_000

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret: leftmost, non-overlapping ASCII-mode regex matches whose `group` meets `min_length`."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]*-----END \1-----",
    ),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,256}:[^\s:/@]{3,256}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def with_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    index: DataFrame | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end` (in code points) of each match in the full text.

    Spans are sorted by start offset, with ties in rule order. `index` is a precomputed `trigram_index` of these
    texts. If it is omitted, an index is built for only the trigrams the rules need.

    Null and empty texts have no spans. Candidates are joined on the text hash, so null or duplicate ids have no
    effect. All rows and columns are preserved, except that `secrets` is overwritten. Empty input returns an empty
    DataFrame.
    """
    return _scan_candidates(
        docs, rules, index, text, "secrets", _SPANS_TYPE, lambda _, spans: spans
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    mask: str = "[REDACTED]",
    index: DataFrame | None = None,
    text: str = "text",
) -> DataFrame:
    """Replace the spans found by `with_secrets` with `mask`, merging overlapping or adjacent spans.

    Null texts and texts without secrets are unchanged.
    """

    def mask_spans(content: str | None, spans: list[Span]) -> str | None:
        segments, masked_end = [], 0
        for _, start, end in spans:
            if start > masked_end or not segments:
                segments.append(content[masked_end:start])
            masked_end = max(masked_end, end)
        return mask.join([*segments, content[masked_end:]]) if spans else content

    return _scan_candidates(docs, rules, index, text, text, pa.string(), mask_spans)


def _scan_candidates(
    docs: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    text: str,
    output: str,
    output_type: pa.DataType,
    report: Callable[[str | None, list[Span]], object],
) -> DataFrame:
    """Scan each text with its candidate rules and store `report(content, spans)` in the `output` column."""
    indexed_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if trigram_query(rule.pattern) != ANY_TEXT
    ]
    full_scan_rule_ids = [
        rule_id for rule_id in range(len(rules)) if rule_id not in indexed_rule_ids
    ]
    candidates = materialize_and_clean_up(
        lambda: _find_candidates(
            docs, [rules[i] for i in indexed_rule_ids], index, text
        )
    )
    can_broadcast = (
        candidates.agg(F.sum(F.size("queries"))).first()[0] or 0
    ) <= MAX_BROADCAST_CANDIDATES

    def scan_text(content: str | None, matched_queries: list[int] | None) -> object:
        rule_ids = sorted(
            full_scan_rule_ids
            + [indexed_rule_ids[query] for query in matched_queries or ()]
        )
        spans = [
            span for rule_id in rule_ids for span in rules[rule_id].spans(content or "")
        ]
        return report(content, sorted(spans, key=lambda span: span[1]))

    @F.arrow_udf(from_arrow_type(output_type))
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, queries in batches:
            for chunk in slice_texts(texts):
                yield pa.array(
                    list(
                        map(
                            scan_text,
                            texts[chunk].to_pylist(),
                            queries[chunk].to_pylist(),
                        )
                    ),
                    output_type,
                )

    def with_output(df: DataFrame, candidate: Column) -> DataFrame:
        return df.withColumn(
            output,
            scan_batches(
                F.when(F.isnotnull(text), sanitize_text(text)), candidate["queries"]
            ),
        )

    return with_lookup(
        docs,
        {"text_hash": text_hash(text)},
        candidates,
        with_output,
        known_small=can_broadcast,
    )


def _find_candidates(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None, text: str
) -> DataFrame:
    queries = [trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = materialize(
            trigram_index(docs, only=set().union(*map(trigrams_in, queries)), text=text)
        )
    return matching_texts(index, queries)

"""Detect credentials using fixed rules and formats learned from labelled examples.

Rule matches serve as labelled credentials. One automaton is learned per kind, plus one for the
other long tokens in the corpus. Tokens that are far more likely under a credential automaton are
also reported, such as a password that appears without its keyword.
"""

import re
import string
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.automata import Automaton, learn_automaton
from cartpulse.llm.frames import map_texts, make_text_udf, select_texts
from cartpulse.sources.scratch import materialize, temporary_tables

# Secret kind -> (pattern, capture group holding the secret, minimum secret length).
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
INFERRED_KIND = "format"
ORDINARY_KIND = "ordinary"

_CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
_WORD_PATTERN = re.compile("[A-Z]?[a-z_.-]*|[A-Z_.-]*")
_ANY_RULE_PATTERN = "|".join(pattern.pattern for pattern, _, _ in RULES.values())

# Automata operate on character classes: digits, hex and non-hex letters in each case, and symbols.
_CHAR_CLASS_TABLE = str.maketrans(
    string.digits + string.ascii_letters,
    "0" * 10 + "a" * 6 + "z" * 20 + "A" * 6 + "Z" * 20,
)
_ALPHABET = "0azAZ+/_.=-"

_SPANS_SCHEMA = (
    "array<struct<kind string, start long, end long, score double, match_start long>>"
)


class Span(NamedTuple):
    """A half-open range of code points in a text. The full match may start at a leading keyword."""

    kind: str
    start: int
    end: int
    match_start: int


def _find_rule_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span(group), match.start())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= min_length
    ]


def _find_all_spans(texts: pa.Array) -> list[tuple[str, list[Span]]]:
    """Return each text with its rule spans, followed by uncovered candidates as `ORDINARY_KIND`."""
    texts = texts.fill_null("")
    prefilter_mask = pc.match_substring_regex(
        texts, _ANY_RULE_PATTERN, ignore_case=True
    ).to_pylist()
    results = []
    for text, may_match in zip(texts.to_pylist(), prefilter_mask):
        spans, covered = _find_rule_spans(text) if may_match else [], bytearray(
            len(text)
        )
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        spans += [
            Span(ORDINARY_KIND, *match.span(), match.start())
            for match in _CANDIDATE_PATTERN.finditer(text)
            if covered.find(0, *match.span()) >= 0
        ]
        results.append((text, spans))
    return results


class SecretFormats(NamedTuple):
    """Learned automata and the log-odds threshold for classifying a candidate as a secret."""

    kinds: dict[str, Automaton]
    ordinary: Automaton
    min_score: float

    def score(self, token: str) -> float:
        """Return the log-likelihood ratio of a token as a credential versus an ordinary token."""
        char_classes = token.translate(_CHAR_CLASS_TABLE)
        log_likelihoods = (
            automaton.log_likelihood(char_classes) for automaton in self.kinds.values()
        )
        return max(
            log_likelihoods, default=float("-inf")
        ) - self.ordinary.log_likelihood(char_classes)

    def secrets(
        self, text: str, spans: list[Span]
    ) -> list[tuple[str, int, int, float, int]]:
        """Return the spans classified as secrets, with scores, sorted by start then rule order."""
        detected = []
        for kind, start, end, match_start in spans:
            score = self.score(token := text[start:end])
            if kind != ORDINARY_KIND:
                detected.append((kind, start, end, score, match_start))
            elif score >= self.min_score and not _WORD_PATTERN.fullmatch(token):
                detected.append((INFERRED_KIND, start, end, score, match_start))
        return sorted(detected, key=lambda secret: secret[1])


def _sample_examples(values: DataFrame, max_examples: int) -> dict[str, list[str]]:
    """Sample up to `max_examples` distinct values per kind, taking those with the smallest hashes.

    Each kind's count sets a hash cutoff, so most values are filtered out within their own tasks.
    """
    scaled_hash = F.xxhash64("value") / 2.0**64 + 0.5
    examples = {}
    with temporary_tables():
        values = materialize(values.distinct())
        for kind, count in values.groupBy("kind").count().collect():
            candidates = values.filter(
                (F.col("kind") == kind)
                & (scaled_hash <= (2 * max_examples + 50) / count)
            )
            examples[kind] = [
                row.value
                for row in candidates.orderBy(scaled_hash, "value").take(max_examples)
            ]
    return examples


def learn_formats(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    min_score: float = 7.0,
    max_examples: int = 900,
    max_example_length: int = 200,
) -> SecretFormats:
    """Learn secret formats from rule matches in `docs` and optional `labelled` (kind, value) rows.

    Each kind, including "ordinary" for non-secret tokens, is fitted on a hash-based sample of at
    most `max_examples` distinct values of up to `max_example_length` characters. Nulls and values
    with characters that the assignment rule does not allow are ignored. Word-like credentials are
    also ignored because they have no distinctive format.
    """

    def extract_examples(batch: pa.RecordBatch) -> list:
        results = _find_all_spans(batch["text"])
        values = {
            (kind, text[start:end])
            for text, spans in results
            for kind, start, end, _ in spans
        }
        return list(zip(*values)) or [[], []]

    values = map_texts(
        select_texts(docs), extract_examples, "kind string, value string"
    )
    if labelled is not None:
        values = values.union(
            labelled.select("kind", "value").filter("kind IS NOT NULL")
        )
    value = F.col("value")
    has_format = (F.col("kind") == ORDINARY_KIND) | ~value.rlike(
        rf"^({_WORD_PATTERN.pattern})\z"
    )
    is_valid = value.rlike(rf"^[A-Za-z0-9+/_.=-]{{1,{max_example_length}}}\z")
    training_values = values.filter(is_valid & has_format)
    automata = {
        kind: learn_automaton(
            (example.translate(_CHAR_CLASS_TABLE) for example in examples), _ALPHABET
        )
        for kind, examples in _sample_examples(training_values, max_examples).items()
    }
    ordinary = automata.pop(ORDINARY_KIND, None) or learn_automaton([], _ALPHABET)
    return SecretFormats(automata, ordinary, min_score)


def find_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with kind, start, end and format score.

    Reports all leftmost, non-overlapping matches of each rule in `RULES`. Tokens of 16 or more
    characters that reach the minimum score are also reported, with kind "format", unless they are
    word-like. Spans are sorted by start, with ties broken by rule order.

    `start` and `end` delimit the secret itself. `match_start` is the start of the full rule match:
    the keyword for an assignment, and `start` for all other kinds.

    Each row is scanned independently and in full, even if its id is null or duplicated. Null or
    empty texts have no spans. Empty input produces empty output.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [formats.secrets(*result) for result in _find_all_spans(batch["text"])],
        ]

    return map_texts(
        select_texts(docs), scan_batch, f"doc_id long, spans {_SPANS_SCHEMA}"
    )


def redaction(
    text: Column | str, formats: SecretFormats, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret with `mask`, merging overlaps. Return null if the text has no secrets."""

    def redact(raw_text: str, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for _, start, end, *_ in formats.secrets(raw_text, spans):
            if start >= cursor:
                parts += [raw_text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, raw_text[cursor:]]) if parts else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(*result) for result in _find_all_spans(texts)], pa.string()
        )

    return make_text_udf(redact_batch, "string")(text)

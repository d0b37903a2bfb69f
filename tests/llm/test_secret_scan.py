"""Tests for secret scanning and credential format learning. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from cartpulse.llm.automata import learn_automaton
from cartpulse.llm.queries import secret_report
from cartpulse.llm.secret_scan import find_secrets, learn_formats, redaction
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, sample_dir
from tests.support import create_df, collect_rows

HEX_DIGITS = "0123456789abcdef"
KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({KEYWORD_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def made_up(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_spans(text, group=2):
    assignments = (
        match for match in re.finditer(ASSIGNMENT_PATTERN, text) if len(match[2]) >= 6
    )
    spans = [(match.start(group), 0, match.end(group), 6) for match in assignments]
    spans += [
        (match.start(), 1, match.end(), 20)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    spans += [
        (match.start(), 2, match.end(), 24) for match in re.finditer("[0-9a-f]+", text)
    ]
    kinds = "assign", "access", "hex"
    return [
        (kinds[kind], start, end)
        for start, kind, end, min_length in sorted(spans)
        if end - start >= min_length
    ]


def collect_spans_by_id(docs, formats):
    rows = find_secrets(docs, formats).collect()
    assert len(rows) == docs.count()
    return {doc_id: [span[:3] for span in spans] for doc_id, spans in rows}


def test_state_merging_recovers_small_grammar():
    rng = random.Random(0)
    examples = ["x" + "ab" * int(math.log(rng.random(), 0.6)) for _ in range(3000)]
    automaton = learn_automaton(examples, "abx")
    assert len(automaton.states) == 3
    assert math.exp(automaton.log_likelihood("xabab")) == pytest.approx(
        0.6**2 * 0.4, rel=0.1
    )
    assert (
        automaton.log_likelihood("x" + "ab" * 3)
        > automaton.log_likelihood("xaabbab") + 10
    )
    for state in automaton.states:
        assert sum(
            math.exp(log_prob) for log_prob, _ in state.values()
        ) == pytest.approx(1)


def test_rules_match_reference_on_edge_cases(spark):
    key = "AKIA" + "Z7" * 8
    digest = made_up(0, HEX_DIGITS, 24)
    texts = [
        f"😀é API_Key\" : '{digest}' and {key} but {key[:-1]} or {digest[:-1]}",
        f"secret={key} token=short password=token=abcdef ſecret=abcdefg toKen=abcdefg",
        "token:\tabcdefg passwd  =  abc.ef apikey=abc",
        " ".join(generate_words("long", 300_000)) + f" {digest} " + "f" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    docs = documents(spark, rows)
    spans = collect_spans_by_id(docs, learn_formats(docs, min_score=math.inf))
    assert spans == {
        doc_id: reference_secret_spans(text or "") for doc_id, text in rows
    }
    assert [span[:2] for span in spans[0]] == [
        ("assign", 15),
        ("hex", 15),
        ("access", 45),
    ]


def test_learned_formats_detect_standalone_credentials_and_ignore_long_words(spark):
    base32 = string.ascii_uppercase + "234567"
    alphanumeric = string.ascii_letters + string.digits
    corpus = [
        (
            n,
            f"{''.join(generate_words(n, 5))} password={made_up(n, HEX_DIGITS, 18)} AKIA{made_up(n, base32, 16)}",
        )
        for n in range(300)
    ]
    known_secrets = [
        ("vendor", f"vk_live_{made_up(n, alphanumeric, 24)}") for n in range(200)
    ]
    known_secrets += [(None, "x1"), ("vendor", None), ("vendor", "é")]
    corpus.append((300, "secret=correcthorsebattery"))
    labelled_df = create_df(spark, known_secrets, "kind string, value string")
    formats = learn_formats(documents(spark, corpus), labelled_df)

    secrets = [made_up(900, HEX_DIGITS, 20), f"ASIA{made_up(901, base32, 16)}"]
    secrets.append(f"vk_test_{made_up(902, alphanumeric, 24)}")
    words = ["internationalisation", "Donaudampfschifffahrt", "UNCHARACTERISTICALLY"]
    words.append("state-of-the-art-result")
    docs = documents(spark, enumerate(f"see {token}." for token in secrets + words))
    expected = [[("format", 4, 4 + len(secret))] for secret in secrets] + [
        [] for _ in words
    ]
    assert collect_spans_by_id(docs, formats) == dict(enumerate(expected))


def test_redaction_masks_overlapping_secrets_once(spark):
    texts = [
        f'é token = "x{made_up(0, HEX_DIGITS, 30)}y" and passwd:hunter22',
        "nothing",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_rows(
        docs.select("doc_id", redaction("text", learn_formats(docs)))
    ) == [
        (0, 'é token = "[REDACTED]" and passwd:[REDACTED]'),
        (1, None),
        (2, None),
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert collect_spans_by_id(docs, learn_formats(docs)) == {}


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        "😀 Token = 'abcdef' token=short",
        f"my_very_long_service_secret={'f' * 24}",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = sorted(secret_report(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in report] == [(1, 0, 0), (1, 0, 1), (0, 0, 0)]
    for row, rule_spans in zip(
        report, ["assign:2:17", "assign:21:52,hex:28:52", ""], strict=True
    ):
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()
        assert row.spans.endswith(rule_spans)


def test_sample_report_includes_all_rule_matches(spark):
    table = pq.read_table(f"{sample_dir()}/documents.parquet").to_pydict()
    report = {row.doc_id: row for row in secret_report(spark, sample_dir()).collect()}
    for doc_id, text in zip(table["doc_id"], table["text"], strict=True):
        spans, row = reference_secret_spans(text, group=0), report[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert re.findall(r"\b(?!format)[a-z]+:\d+:\d+", row.spans) == formatted_spans
